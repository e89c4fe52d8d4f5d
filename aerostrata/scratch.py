"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aerostrata import limits


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder until the program ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="aerostrata-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_scratch_root(spark)}/aerostrata/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back.

    Prefer this in iterative jobs: a checkpoint's size estimate compounds with every join, until
    planning time is dominated by multiplying huge numbers.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to reread, with upper bounds on its row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int
    metrics: dict

    @property
    def is_small(self) -> bool:
        return self.size <= limits.BROADCAST_BYTES

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits within the broadcast threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def derive(
        self, transform: Callable[[DataFrame], DataFrame], copies: int = 1
    ) -> "Measured":
        """Apply ``transform`` and update the row count and size bounds.

        The transform may add up to four numeric columns and emit up to ``copies`` rows per input row.
        """
        size = (self.size + 32 * self.count) * copies
        derived = replace(
            self, rows=transform(self.rows), count=self.count * copies, size=size
        )
        # Few rows reach the maximum fan-out, so remeasure if the bound crosses the broadcast threshold.
        should_remeasure = copies > 1 and self.is_small and not derived.is_small
        return checkpoint_with_metrics(derived.rows) if should_remeasure else derived


def checkpoint_with_metrics(rows: DataFrame | Measured, **metrics: Column) -> Measured:
    """Checkpoint ``rows``, collecting row count, size and aggregate ``metrics`` in the same pass."""
    if isinstance(rows, Measured):
        return rows
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    metrics |= {
        "_count": F.count("*"),
        "_size": F.expr(f"coalesce(sum({row_size_sql}), 0)"),
    }
    observation = Observation()
    checkpointed = cut_lineage(
        rows.observe(observation, *(v.alias(k) for k, v in metrics.items()))
    )
    observed = dict(observation.get)
    return Measured(
        checkpointed, observed.pop("_count"), observed.pop("_size"), observed
    )


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimated_size_sql(f"{expr}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _estimated_size_sql("_item", data_type.elementType)
        if "_item" in element_size_sql:
            return f"24 + coalesce(aggregate({expr}, 0L, (_sum, _item) -> _sum + {element_size_sql}), 0)"
        return f"24 + coalesce(bigint(array_size({expr})) * ({element_size_sql}), 0)"
    return "8"
