"""Size thresholds at which operators switch strategy. They affect performance, never results."""

# A table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = 64_000_000
# Maximum number of narrow rows (graph edges, rows of an ordered group) processed by one task.
TASK_ROWS = 500_000
# Maximum rows per join key on each side before the skewed key is split into tiles.
TILE_ROWS = 1024
# Maximum distinct positions in a cube before it is split: for radius searches, where a
# cube's points are cheap to test, and for global searches, where they must be ranked.
RADIUS_LEAF_SITES = 512
GLOBAL_LEAF_SITES = 64
# The same threshold for searches with many boundaries or probes, which visit far more cubes.
FINE_LEAF_SITES = 16
# Skew detection samples about this many rows from a key or cube that is at its size limit.
SAMPLED_ROWS = 16
# Once a dataset has this many directories of appended or changed rows, some are compacted.
FOLD_EVERY = 32
# Lookups of up to this many keys use a pushed-down filter so the scan can skip other data.
LOOKUP_KEYS = 1000
