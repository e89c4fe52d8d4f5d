"""Feature change history. Late-arriving messages are ordered by ``msg_time``."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
    when,
)

from aerostrata.feeds import AIRPORTS, AIRSPACES, FEEDS, OBSTACLES, Feed
from aerostrata.functions.fields import to_metres, measure_in_metres
from aerostrata.functions.times import to_microseconds, to_utc_date
from aerostrata.layers.gold import AIRPORT_AIRSPACES, select_locations
from aerostrata.layers.processed import cast_fields
from aerostrata.layers.records import (
    RECORD_ORDER,
    decode_messages,
    extract_named_records,
)
from aerostrata.operators.grouped import latest_per_key, union_all, union_labelled
from aerostrata.operators.ordered import with_running_aggregates, with_previous_row
from aerostrata.scratch import cut_lineage
from aerostrata.session import parallel_map
from aerostrata.sources.store import Store
from aerostrata.sources.tables import read_messages

SNAPSHOT_INSTANTS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (6, 10, 14))


def _records(
    spark: SparkSession, data_dir: str, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    return extract_named_records(
        decode_messages(read_messages(spark, data_dir, feed)), fields
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per name, merging consecutive records with the same ``state``."""
    numbered = with_running_aggregates(
        records,
        ["name"],
        RECORD_ORDER,
        sums={"records_before": lit(1)},
        maxima={"previous": struct(*RECORD_ORDER, "state")},
    )
    # A version is closed by the next version's first record, or by the name's end marker.
    version_starts = numbered.filter(~col("state").eqNullSafe(col("previous.state")))
    end_markers = numbered.groupBy("name").agg(count("*").alias("records_before"))
    boundaries = with_running_aggregates(
        union_all(
            [
                version_starts.select("name", "records_before", "msg_time", "state"),
                end_markers,
            ]
        ),
        ["name"],
        ["records_before"],
        sums={"version_no": lit(1)},
        maxima={"start": struct("records_before", "msg_time", "state")},
    )
    return boundaries.filter(isnotnull("start")).select(
        "name",
        col("version_no").cast("int"),
        "start.state.*",
        col("start.msg_time").alias("valid_from"),
        col("msg_time").alias("valid_to"),
        (col("records_before") - col("start.records_before")).alias("records"),
    )


def airspace_limit_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each airspace's type and vertical limits, with its validity period.

    The processed layer keeps only the latest values; this dataset supports point-in-time queries.
    ``valid_to`` is null for the current version, and reverting to earlier values starts a new one.
    """
    fields = ("type", *AIRSPACES.numbers, "lowerLimit_unit", "upperLimit_unit")
    limits = (
        to_metres(col(f"{bound}Limit_value"), col(f"{bound}Limit_unit")).alias(
            f"{bound}_m"
        )
        for bound in ("lower", "upper")
    )
    records = cast_fields(
        _records(spark, data_dir, AIRSPACES, fields), AIRSPACES
    ).select("name", *RECORD_ORDER, struct("type", *limits).alias("state"))
    history = build_version_history(records.distinct())
    return Store(spark, output).replace("airspace_limit_history", history)


def obstacle_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and resent obstacle records per UTC day.

    A record is changed if its type, position, elevation or height differs from the previous record
    with the same name. Resent records are unchanged and show the overhead of polling full snapshots.
    """
    measures_m = (
        measure_in_metres(col(f"{field}_parsed")) for field in OBSTACLES.measures
    )
    records = cast_fields(
        _records(spark, data_dir, OBSTACLES, OBSTACLES.fields), OBSTACLES
    ).select(
        "name",
        *RECORD_ORDER,
        struct("type", *OBSTACLES.position, *measures_m).alias("state"),
    )
    is_changed = col("state") != col("previous.state")
    return (
        with_previous_row(records.distinct(), ["name"], RECORD_ORDER, ["state"])
        .groupBy(to_utc_date(col("msg_time")).alias("day"))
        .agg(
            count_if(isnull("previous")).alias("new_records"),
            count_if(is_changed).alias("changed_records"),
            count_if(~is_changed).alias("resent_records"),
            count_distinct(when(is_changed, col("name"))).alias("changed_names"),
        )
    )


def airport_airspaces_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instants: Sequence[datetime] = SNAPSHOT_INSTANTS,
) -> DataFrame:
    """Write a snapshot of the airport-airspace pairs as of just before each instant.

    Each snapshot is a separate slice, so rebuilding one leaves the others untouched. The topics
    are read once regardless of the number of snapshots.
    """
    instants = sorted({instant.astimezone(UTC) for instant in instants})
    all_instants = array(*map(lit, instants))
    later_instants = F.filter(all_instants, lambda instant: instant > col("msg_time"))

    def build_location_snapshots(feed: Feed) -> DataFrame:
        records = _records(spark, data_dir, feed, feed.texts + feed.position)
        records = records.filter(col("msg_time") < instants[-1]).withColumn(
            "next", later_instants[0]
        )
        # Only the latest record per name between consecutive instants can appear in a snapshot.
        candidates = cast_fields(
            latest_per_key(records, ["name", "next"], RECORD_ORDER), feed
        )
        exploded = select_locations(candidates, *RECORD_ORDER).withColumn(
            "as_of", explode(later_instants)
        )
        return cut_lineage(
            select_locations(
                latest_per_key(exploded, ["name", "as_of"], RECORD_ORDER), "as_of"
            )
        )

    airports, airspaces = parallel_map(
        spark, build_location_snapshots, [AIRPORTS, AIRSPACES]
    )
    pairs = AIRPORT_AIRSPACES.pairs(airports, airspaces, on=["as_of"])
    slice_labels = [f"{instant:%Y%m%dT%H%M%S.%f}" for instant in instants]
    slice_col = map_from_arrays(all_instants, lit(slice_labels))[col("as_of")]
    with Store(spark, output).release() as draft:
        draft.replace_slices("airport_airspaces_as_of", pairs, slice_col, slice_labels)
    return draft.read("airport_airspaces_as_of", slice_labels)


def stale_features(
    spark: SparkSession, data_dir: str, stale_after: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return names last seen more than ``stale_after`` before their feed's latest message.

    The provider never sends deletions, so these features would stay current indefinitely.
    """

    def find_stale(feed: Feed) -> DataFrame:
        max_msg_time = read_messages(spark, data_dir, feed).select(
            unix_micros(F.max("msg_time"))
        )
        return (
            _records(spark, data_dir, feed, [])
            .distinct()
            .groupBy("name")
            .agg(
                F.min("msg_time").alias("first_seen"),
                F.max("msg_time").alias("last_seen"),
                count("*").alias("sightings"),
            )
            .filter(
                unix_micros("last_seen")
                < max_msg_time.scalar() - to_microseconds(stale_after)
            )
        )

    return union_labelled("feed", {feed.name: find_stale(feed) for feed in FEEDS})
