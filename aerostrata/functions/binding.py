"""Optimizer and codegen barriers that prevent inlining without changing results.

Catalyst inlines an expression into every filter and field access that references it, which
multiplies the cost of expensive operations such as JSON parsing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(**columns: Column) -> Column:
    """Wrap named columns in a generator for ``select`` so downstream filters cannot inline them."""
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Force downstream operators into a separate generated method, leaving the rows unchanged.

    Whole-stage codegen fuses a chain of joins into one method. The JVM does not JIT-compile
    methods larger than 8 kB, so they run many times slower.
    """
    return df.select(inline(array(struct("*"))))
