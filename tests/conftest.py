from tests.support.fixtures import (
    any_size,
    as_if_huge,
    odd,
    spark,
    store,
    tables,
    uncoalesced,
)

__all__ = ["any_size", "as_if_huge", "odd", "spark", "store", "tables", "uncoalesced"]
