"""The medallion pipeline (topics to raw to processed to gold), run end to end or layer by layer."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from aerostrata.feeds import AIRPORTS, AIRSPACES, FEEDS, OBSTACLES, Feed
from aerostrata.layers.gold import (
    AIRPORT_AIRSPACES,
    AIRPORT_OBSTACLES,
    GOLD_DATASETS,
    ProximityDataset,
    get_current_locations,
    select_locations,
    union_gold_datasets,
)
from aerostrata.layers.processed import build_processed_and_rejected
from aerostrata.layers.raw import build_raw, read_raw, replace_raw
from aerostrata.layers.records import REJECTED_COLUMNS
from aerostrata.operators.grouped import union_labelled
from aerostrata.session import parallel_map
from aerostrata.sources.store import Draft, Release, Store
from aerostrata.sources.tables import read_topics

LAYERS = ("raw", "processed", "gold")
DATASETS = (
    *(feed.raw for feed in FEEDS),
    *(feed.processed for feed in FEEDS),
    *(dataset.name for dataset in GOLD_DATASETS),
)


def write_raw(draft: Draft, topics: dict[Feed, DataFrame]) -> None:
    """Overwrite the raw datasets. This is the only read of the topics, so it pins the input snapshot."""

    def write_feed(feed: Feed) -> None:
        replace_raw(draft, feed, build_raw(topics[feed]))

    parallel_map(draft.store.spark, write_feed, topics)


def write_processed(draft: Draft, feeds: Iterable[Feed]) -> None:
    """Rebuild the processed and rejected datasets from the stored raw layer."""

    def write_feed(feed: Feed) -> None:
        df = build_processed_and_rejected(read_raw(draft, feed), feed)
        draft.route(
            df,
            when(isnull("reason"), feed.processed).otherwise(feed.rejected),
            {
                feed.processed: df.drop("json", "reason").columns,
                feed.rejected: REJECTED_COLUMNS,
            },
        )

    parallel_map(draft.store.spark, write_feed, feeds)


def write_gold(
    draft: Draft, datasets: Sequence[ProximityDataset] = GOLD_DATASETS
) -> None:
    """Rebuild the gold datasets from the stored processed layer."""

    def write_dataset(gold: ProximityDataset) -> None:
        airports, others = (
            select_locations(draft.read(feed.processed))
            for feed in (AIRPORTS, gold.other)
        )
        draft.replace(gold.name, gold.pairs(airports, others))

    parallel_map(draft.store.spark, write_dataset, datasets)


def run_medallion(
    topics: dict[Feed, DataFrame],
    store: Store,
    *,
    gold: Sequence[ProximityDataset] = GOLD_DATASETS,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> Release:
    """Rebuild all layers from the topics' messages and return the latest published release.

    Each layer is built from the previous stored layer, so all reflect the same messages, and they
    are published together at the end. Restarting with the same ``run_id`` resumes after the last
    completed layer. ``stop_after`` ends the run after the given layer without publishing.
    """
    if stop_after not in (None, *LAYERS):
        raise ValueError(f"stop_after must be one of {LAYERS}")
    draft = store.draft(run_id)
    steps = (
        lambda: write_raw(draft, topics),
        lambda: write_processed(draft, topics),
        lambda: write_gold(draft, gold),
    )
    for step_no, (layer, write_layer) in enumerate(zip(LAYERS, steps), start=1):
        if step_no > draft.steps_saved:
            write_layer()
            draft.save_step()
        if layer == stop_after:
            return store.latest()
    draft.publish()
    return store.latest()


def count_stored_rows(release: Release, names: Iterable[str] = DATASETS) -> DataFrame:
    """Return the ``row_count`` of each ``dataset``. Raises ``MissingDataset`` if one is not stored."""
    counts = {
        name: release.read(name).agg(count("*").alias("row_count")) for name in names
    }
    return union_labelled("dataset", counts)


def read_gold_pairs(release: Release) -> DataFrame:
    """Read and union both gold datasets of a release."""
    return union_gold_datasets(
        {dataset: release.read(dataset.name) for dataset in GOLD_DATASETS}
    )


def medallion_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archived topics and return both stored gold datasets.

    ``dataset`` identifies each row's source, and ``other_name`` and ``other_type`` describe the
    airspace or obstacle. Rerunning with the same ``output`` overwrites every dataset.
    """
    return read_gold_pairs(
        run_medallion(read_topics(spark, data_dir), Store(spark, output))
    )


def dataset_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline and return row counts for the eight stored datasets.

    This is a quick sanity check of a completed run. To count rows in an existing store without
    running the pipeline, use ``count_stored_rows``.
    """
    return count_stored_rows(
        run_medallion(read_topics(spark, data_dir), Store(spark, output))
    )


def medallion_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_cutoff: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Simulate recovery: return published row counts after a run stops before gold and after it resumes.

    While the run is stopped, readers still see all eight datasets from the previous run.
    """
    topics = read_topics(spark, data_dir)
    store = Store(spark, output)
    run_id = uuid.uuid4().hex
    is_before_cutoff = col("msg_time") < first_run_cutoff
    run_medallion(
        {feed: messages.filter(is_before_cutoff) for feed, messages in topics.items()},
        store,
    )
    stopped = run_medallion(topics, store, run_id=run_id, stop_after="processed")
    restarted = run_medallion(topics, store, run_id=run_id)
    return union_labelled(
        "phase",
        {
            "after_stop": count_stored_rows(stopped),
            "after_restart": count_stored_rows(restarted),
        },
    )


def raw_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the three raw datasets and return each payload with its latest message time.

    The provider is polled repeatedly, so most payloads are duplicates. The raw layer stores each
    distinct payload unchanged, even if corrupt, so that downstream layers can always be rebuilt.
    """
    with Store(spark, output).release() as draft:
        write_raw(draft, read_topics(spark, data_dir))
    raw = union_labelled("feed", {feed.name: draft.read(feed.raw) for feed in FEEDS})
    return raw.select("feed", "json", col("msg_time").alias("last_time"))


def process_feed(
    spark: SparkSession, data_dir: str, feed: Feed, output: str | None
) -> Release:
    """Rebuild one feed's raw, processed and rejected datasets."""
    with Store(spark, output).release() as draft:
        write_raw(draft, read_topics(spark, data_dir, [feed]))
        write_processed(draft, [feed])
    return draft


def _flatten_measure(measure: str) -> list[Column]:
    suffixes = {"value": "value", "unit": "unit", "referenceDatum": "datum"}
    return [
        col(f"{measure}_parsed.{field}").alias(f"{measure}_{suffix}")
        for field, suffix in suffixes.items()
    ]


def airports_processed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the processed airports and return their stored positions and elevations.

    Only the latest record per name is kept. Out-of-range coordinates are preserved, and the
    elevation keeps its original unit.
    """
    processed = process_feed(spark, data_dir, AIRPORTS, output).read(AIRPORTS.processed)
    return processed.select(
        "name", "country", "latitude", "longitude", *_flatten_measure("elevation")
    )


def airspaces_processed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the processed airspaces and return their stored limits and geometries.

    Only the latest record per name is kept. Limits keep their original units, and the geometry is
    a JSON string whether it arrived as a nested object or as a string.
    """
    processed = process_feed(spark, data_dir, AIRSPACES, output).read(
        AIRSPACES.processed
    )
    limits = (
        col(f"{bound}Limit_value").alias(f"{bound}_limit")
        for bound in ("lower", "upper")
    )
    return processed.select("name", "type", *limits, "geometry")


def obstacles_processed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the processed obstacles and return their stored positions, elevations and heights.

    Only the latest record per name is kept, even if different obstacles share the name;
    ``name_collisions`` reports those cases. Measures keep their original units.
    """
    processed = process_feed(spark, data_dir, OBSTACLES, output).read(
        OBSTACLES.processed
    )
    return processed.select(
        "name",
        "type",
        "latitude",
        "longitude",
        *_flatten_measure("elevation"),
        *_flatten_measure("height"),
    )


def _rebuild_gold_dataset(
    spark: SparkSession, data_dir: str, gold: ProximityDataset, output: str | None
) -> DataFrame:
    topics = read_topics(spark, data_dir, [AIRPORTS, gold.other])
    pairs = gold.pairs(
        *(get_current_locations(messages, feed) for feed, messages in topics.items())
    )
    return Store(spark, output).replace(gold.name, pairs)


def airport_airspaces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the pairs of airports and airspaces whose first vertex is under 30 km away.

    Rebuilds only this gold dataset from the topics' current records. A record without a valid
    position produces no pairs, even if an earlier record had a valid position.
    """
    return _rebuild_gold_dataset(spark, data_dir, AIRPORT_AIRSPACES, output)


def airport_obstacles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the pairs of current airports and obstacles under 5 km apart.

    Rebuilds only this gold dataset from the topics' current records. It shows planners which
    obstacles are near each airport.
    """
    return _rebuild_gold_dataset(spark, data_dir, AIRPORT_OBSTACLES, output)
