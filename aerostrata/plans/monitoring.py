"""Health and volume metrics for the topics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from aerostrata.functions.json_text import parse_records
from aerostrata.functions.times import to_utc_date
from aerostrata.layers.records import decode_messages, extract_named_records
from aerostrata.operators.ordered import with_running_aggregates
from aerostrata.sources.store import Store
from aerostrata.sources.tables import read_all_messages

# HyperLogLog (HLL) sketches use 2^14 registers, for a standard error under 1%.
SKETCH_BITS = 14
# Tracking this many names keeps each count's error within 0.025% of the total.
MAX_TRACKED_NAMES = 10_000


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, redelivered and late messages for each topic partition.

    A message is late if one with a lower offset has a later timestamp.
    """
    partition_cols = ["feed", "msg_partition"]
    offset = col("msg_offset")
    msg_time_us = unix_micros("msg_time")
    messages = (
        read_all_messages(spark, data_dir)
        .groupBy(*partition_cols, "msg_offset", "msg_time")
        .count()
    )
    with_running_max = with_running_aggregates(
        messages,
        partition_cols,
        ["msg_offset"],
        maxima={"offset_before": offset, "newest_before": msg_time_us},
    )
    offset_gap = offset - col("offset_before") - 1
    delay_us = greatest(col("newest_before") - msg_time_us, lit(0))
    return with_running_max.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        zeroifnull(F.sum(offset_gap)).alias("missing_offsets"),
        count_if(offset_gap > 0).alias("gaps"),
        count_if(delay_us > 0).alias("late_messages"),
        floor(F.max(delay_us) / 1000).alias("max_late_ms"),
    )


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of payloads and names per ``feed`` and UTC day."""

    def build_sketch(column: Column) -> Column:
        # HLL sketches ignore empty strings, which count as values here, so hash the input first.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)

    records = posexplode_outer(parse_records(col("json"), ["name"])).alias(
        "record_no", "record"
    )
    is_first_in_message = zeroifnull("record_no") == 0
    return (
        decode_messages(messages, "feed")
        .select("feed", to_utc_date(col("msg_time")).alias("day"), "json", records)
        .groupBy("feed", "day")
        .agg(
            count_if(is_first_in_message).alias("row_count"),
            build_sketch(when(is_first_in_message, col("json"))).alias("texts"),
            build_sketch(col("record.name")).alias("names"),
        )
    )


def estimate_counts_for_days(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Return each feed's row count and estimated distinct payloads and names for a date range.

    ``sketches`` is the output of ``build_daily_sketches``. Both dates are inclusive.
    """
    in_date_range = col("day").between(start_date.isoformat(), end_date.isoformat())
    return sketches.filter(in_date_range).groupBy("feed").agg(*_sketch_aggregates())


def _sketch_aggregates() -> list[Column]:
    distinct_counts = (
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("texts", "names")
    )
    return [F.sum("row_count").alias("row_count"), *distinct_counts]


def feed_distinct_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each topic's distinct payloads and names, per day and overall (null ``day``).

    These approximate the row counts of the raw and processed layers. The daily sketches are stored
    so that ``estimate_counts_for_days`` can query any date range without rereading the topics.
    """
    sketches = build_daily_sketches(read_all_messages(spark, data_dir))
    stored = Store(spark, output).replace("feed_daily_sketches", sketches)
    return stored.groupingSets([["feed", "day"], ["feed"]], "feed", "day").agg(
        *_sketch_aggregates()
    )


def frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the names that make up at least ``min_share`` of a feed's named records, in one pass.

    Uses a fixed-size top-k sketch instead of counting every name, so ``records`` is an estimate
    and names with as little as 90% of ``min_share`` may also be returned.
    """
    threshold = 0.9 * min_share
    num_candidates = min(int(2 / threshold), MAX_TRACKED_NAMES)
    top_k = call_function(
        "approx_top_k", col("name"), lit(num_candidates), lit(MAX_TRACKED_NAMES)
    )
    return (
        extract_named_records(
            decode_messages(read_all_messages(spark, data_dir), "feed")
        )
        .groupBy("feed")
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select("feed", inline("top").alias("name", "records"), "total")
        .filter(col("records") >= col("total") * threshold)
    )
