"""DataFrame transformations that build the raw, processed and gold layers."""
