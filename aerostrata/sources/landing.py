"""Landing folders of JSON Lines files, used instead of Kafka topics when there is no broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    trim,
    xxhash64,
)

FILE_COLUMNS = ("file_path", "file_modification_time")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-blank line of a folder's files as a message, with ``FILE_COLUMNS``.

    The message time is the file's modification time, so newer files supersede older ones. The
    partition is a hash of the file path, and the offset increases with the position in the file.

    U+FEFF at the very start of a file is a byte order mark, not message content. Producers whose
    messages may begin with that character must start each file with a blank line.
    """
    lines = spark.read.text(folder).select(
        "value",
        *(f"_metadata.{column}" for column in (*FILE_COLUMNS, "file_block_start")),
        monotonically_increasing_id().bitwiseAND(2**31 - 1).alias("line_in_task"),
    )
    block_start_kib = shiftright("file_block_start", 10)
    return lines.filter(trim("value") != "").select(
        xxhash64("file_path").alias("msg_partition"),
        (shiftleft(block_start_kib, 31) + col("line_in_task")).alias("msg_offset"),
        col("file_modification_time").alias("msg_time"),
        lit(None).cast("string").alias("msg_key"),
        col("value").cast("binary").alias("msg_value"),
        *FILE_COLUMNS,
    )
