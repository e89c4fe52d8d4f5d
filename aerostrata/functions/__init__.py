"""Column expressions for JSON decoding, typed fields, and spherical and planar geometry."""
