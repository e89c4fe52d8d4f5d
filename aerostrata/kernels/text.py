"""Name normalisation and hashing kernels with no built-in Spark equivalent."""

import unicodedata

import numpy as np
import pyarrow as pa

# Base of the polynomial hash; any large odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def fold_names(names: pa.Array) -> pa.Array:
    """Normalise names to lowercase NFD, keeping only letters and decimal digits."""
    decomposed = (
        unicodedata.normalize("NFD", name).lower() for name in names.to_pylist()
    )
    folded = [
        "".join(c for c in name if c.isalpha() or c.isdecimal()) for name in decomposed
    ]
    return pa.array(folded, pa.string())


def deletion_hashes(names: pa.Array) -> pa.Array:
    """Return the distinct hashes of each name and all its single-character deletions.

    Uses prefix and suffix sums of a polynomial hash to compute them in linear time per name.
    """

    def hash_variants(name: str) -> np.ndarray:
        # Append a NUL sentinel so that deleting it yields the hash of the original name.
        code_points = np.frombuffer(f"{name}\0".encode("utf-32-le"), np.uint32)
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE))
        terms = code_points * powers
        shifted_terms = np.roll(code_points, -1) * powers
        shifted_terms[-1] = 0
        prefix_sums = np.cumsum(terms) - terms
        suffix_sums = np.cumsum(shifted_terms[::-1])[::-1]
        return np.unique(prefix_sums + suffix_sums).view(np.int64)

    return pa.array(
        [hash_variants(name) for name in names.to_pylist()], pa.list_(pa.int64())
    )
