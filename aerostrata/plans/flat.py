"""The flat mode of the main job: raw documents with a column per field, and no gold layer.

Unlike the main mode, it deduplicates by name even in the raw layer, so history is not retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerostrata.feeds import FEEDS, Feed
from aerostrata.layers.inference import expand_record_columns, infer_fields
from aerostrata.layers.processed import get_latest_per_name, cast_fields
from aerostrata.layers.raw import replace_raw
from aerostrata.layers.records import decode_messages, extract_raw_records, with_fields
from aerostrata.operators.grouped import union_labelled
from aerostrata.scratch import cut_lineage
from aerostrata.session import parallel_map
from aerostrata.sources.store import Release, Store
from aerostrata.sources.tables import read_topics


def build_flat_documents(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each name, with one column per field.

    Declared fields are strings and undeclared fields use their inferred types. Unnamed records and
    corrupt messages collapse into a single row with a null name.
    """
    records = extract_raw_records(decode_messages(messages)).drop("json")
    latest_records = cut_lineage(get_latest_per_name(records).select("record"))
    parsed = with_fields(latest_records, feed.fields)
    undeclared_fields = infer_fields(latest_records).filter(
        ~col("field").isin(*feed.fields)
    )
    return expand_record_columns(
        parsed, undeclared_fields, reserved=cast_fields(parsed, feed).columns
    )


def run_flat(topics: dict[Feed, DataFrame], store: Store) -> Release:
    """Overwrite each feed's flat raw dataset and the processed dataset built from it."""

    def write_feed(feed: Feed) -> None:
        replace_raw(draft, feed, build_flat_documents(topics[feed], feed))
        draft.replace(feed.processed, cast_fields(draft.read(feed.raw), feed))

    with store.release() as draft:
        parallel_map(store.spark, write_feed, topics)
    return draft


def flat_raw_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the flat mode over the archived topics and return the stored processed datasets.

    The result has one row per ``feed`` and name. Fields missing from a feed are null.
    """
    release = run_flat(read_topics(spark, data_dir), Store(spark, output))

    def read_declared_fields(feed: Feed) -> DataFrame:
        return release.read(feed.processed).select(
            *feed.texts,
            *(("latitude", "longitude") if feed.position else ()),
            *feed.numbers,
            *(
                col(f"{field}_parsed.value").alias(f"{field}_value")
                for field in feed.measures
            ),
        )

    return union_labelled(
        "feed", {feed.name: read_declared_fields(feed) for feed in FEEDS}
    ).select(
        "feed",
        "name",
        "country",
        "type",
        "latitude",
        "longitude",
        col("lowerLimit_value").alias("lower_limit"),
        col("upperLimit_value").alias("upper_limit"),
        "elevation_value",
        "height_value",
    )
