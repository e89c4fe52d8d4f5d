"""Serving layer for dashboards and API clients: named datasets as rows, JSON documents or pages.

These jobs serve the datasets that the main job wrote to ``output``, and build a dataset from the
topics only if it is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from aerostrata.feeds import AIRPORTS, FEEDS, OBSTACLES, Feed
from aerostrata.functions.binding import once
from aerostrata.functions.json_text import (
    to_json_string,
    member_to_json,
    parse_object_members,
)
from aerostrata.layers.gold import GOLD_DATASETS, ProximityDataset, union_gold_datasets
from aerostrata.layers.processed import build_processed
from aerostrata.layers.records import decode_messages
from aerostrata.operators.grouped import union_labelled
from aerostrata.operators.ordered import with_row_index
from aerostrata.plans.medallion import write_gold
from aerostrata.session import parallel_map
from aerostrata.sources.connectors import DocumentDatabase
from aerostrata.sources.store import Release, Store
from aerostrata.sources.tables import read_documents, read_messages

# Maps each public dataset to the key columns that identify and order its rows.
SERVED_DATASET_KEYS = {feed.processed: ("name",) for feed in FEEDS} | {
    gold.name: ("airport_name", gold.other_name) for gold in GOLD_DATASETS
}


def read_served(release: Release, name: str) -> DataFrame:
    """Read a public dataset. Raises ``ValueError`` for raw, quarantine or any other datasets."""
    if name not in SERVED_DATASET_KEYS:
        raise ValueError(
            f"{name!r} is not served; choose from {', '.join(SERVED_DATASET_KEYS)}"
        )
    return release.read(name)


def to_json_documents(
    df: DataFrame, feed: Feed | None, bookkeeping: bool = True
) -> DataFrame:
    """Serialize each row of a public dataset as a JSON object string.

    Undeclared fields in a ``feed``'s records become top-level members with their original type and
    value. With ``bookkeeping``, the library's metadata columns are also included, and take
    precedence over fields of the same name.
    """
    if feed is None or "record" not in df.columns:
        return df.select(to_json(struct("*")).alias("value"))
    columns = [
        column for column in df.columns if bookkeeping or column in feed.declared
    ]
    base_json = to_json(struct(*columns))
    extra_members = transform(
        _undeclared_fields(col("record"), [*feed.declared, *columns]),
        lambda member: concat_ws(
            ":", to_json_string(member["field"]), member_to_json(member)
        ),
    )
    unclosed_json = concat_ws(
        ",", regexp_replace(base_json, r"\}\z", ""), extra_members
    )
    return df.select(concat(unclosed_json, lit("}")).alias("value"))


def _undeclared_fields(document: Column, known_fields: Sequence[str]) -> Column:
    non_null_members = F.filter(
        parse_object_members(document), lambda member: isnotnull(member["kind"])
    )
    return F.filter(
        non_null_members, lambda member: ~member["field"].isin(*known_fields)
    )


def export_served(
    store: Store, names=tuple(SERVED_DATASET_KEYS), bookkeeping: bool = True
) -> Release:
    """Overwrite ``<name>_json`` with the ``to_json_documents`` output of each named public dataset."""
    feeds = {feed.processed: feed for feed in FEEDS}
    with store.release() as draft:
        documents = {
            f"{name}_json": to_json_documents(
                read_served(draft, name), feeds.get(name), bookkeeping
            )
            for name in names
        }
        draft.replace_all(documents, format="text")
    return draft


def read_exported_pairs(release: Release) -> DataFrame:
    """Parse both gold datasets from their JSON exports and return their union."""

    def parse_export(gold: ProximityDataset) -> DataFrame:
        document = from_json("value", release.read(gold.name).schema)
        return (
            release.read(f"{gold.name}_json").select(once(doc=document)).select("doc.*")
        )

    return union_gold_datasets({gold: parse_export(gold) for gold in GOLD_DATASETS})


def mirror_served(release: Release, database: DocumentDatabase) -> None:
    """Write each public dataset to the database, overwriting the collection of the same name."""
    for name in SERVED_DATASET_KEYS:
        database.replace(name, read_served(release, name))


def preview(release: Release, name: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows of a public dataset, sorted by name, with a 1-based ``row_no``."""
    sort_keys = SERVED_DATASET_KEYS.get(name, ())
    first_rows = read_served(release, name).orderBy(*sort_keys).limit(num_rows)
    entries = sort_array(collect_list(struct(*sort_keys, struct("*").alias("row"))))
    numbered = first_rows.agg(entries.alias("entries")).select(posexplode("entries"))
    return numbered.select((col("pos") + 1).alias("row_no"), "col.row.*")


def paginate(features: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page of features, sorted by name, in the provider's page format."""
    indexed, total = with_row_index(features, ["name"])
    entry = struct("row_index", struct(*features.columns).alias("item"))
    return indexed.groupBy(expr(f"row_index DIV {page_size:d} + 1").alias("page")).agg(
        lit(page_size).alias("limit"),
        lit(total).cast("bigint").alias("totalCount"),
        lit(-(-total // page_size)).cast("bigint").alias("totalPages"),
        sort_array(collect_list(entry))["item"].alias("items"),
    )


def _ensure_datasets(
    spark: SparkSession, data_dir: str, output: str | None, names
) -> Store:
    """Build any missing public datasets in ``names`` from the topics and return the store."""
    store = Store(spark, output)
    missing = set(names) - set(store.latest().datasets)

    def process_feed(feed: Feed) -> None:
        payloads = decode_messages(read_messages(spark, data_dir, feed))
        draft.replace(feed.processed, build_processed(payloads, feed))

    if missing:
        with store.release() as draft:
            parallel_map(
                spark,
                process_feed,
                [feed for feed in FEEDS if feed.processed in missing],
            )
            write_gold(draft, [gold for gold in GOLD_DATASETS if gold.name in missing])
    return store


def dataset_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the public datasets as JSON and return the exported documents with their key fields.

    ``json`` holds the full document, including stored and undeclared fields. The other columns
    are parsed from it, and are null for datasets that do not declare them.
    """
    release = export_served(
        _ensure_datasets(spark, data_dir, output, SERVED_DATASET_KEYS)
    )
    airports, airspaces, obstacles = (feed.processed for feed in FEEDS)
    field_aliases = {
        **dict.fromkeys(
            (airports, obstacles), {"name": "name", "latitude": "latitude"}
        ),
        airspaces: {"name": "name", "upperLimit_value": "upper_limit"},
    }
    for gold in GOLD_DATASETS:
        key_aliases = {"airport_name": "name", gold.other_name: "other_name"}
        field_aliases[gold.name] = key_aliases | {"distance_km": "distance_km"}

    def parse_export(name: str) -> DataFrame:
        document = from_json(
            "value", release.read(name).select(*field_aliases[name]).schema
        )
        lines = release.read(f"{name}_json").select("value", once(doc=document))
        return lines.selectExpr("value AS json", "doc.*").withColumnsRenamed(
            field_aliases[name]
        )

    return union_labelled(
        "dataset", {name: parse_export(name) for name in SERVED_DATASET_KEYS}
    ).select(
        "dataset",
        "name",
        "other_name",
        "latitude",
        "upper_limit",
        "distance_km",
        "json",
    )


def served_undeclared_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the processed datasets for dashboards and return each exported undeclared field.

    Documents contain only their declared and undeclared fields, all at the top level, so clients
    can use paths like ``runways[0].designator``. ``json`` holds a field's value as JSON, and
    ``text_value`` holds the decoded value of a string field.
    """
    names = [feed.processed for feed in FEEDS]
    store = _ensure_datasets(spark, data_dir, output, names)
    release = export_served(store, names, bookkeeping=False)

    def read_undeclared_fields(feed: Feed) -> DataFrame:
        name = from_json("value", "name string")["name"]
        documents = release.read(f"{feed.processed}_json").select(
            "value", once(name=name)
        )
        member = col("member")
        members = explode(_undeclared_fields(col("value"), feed.declared))
        return documents.withColumn("member", members).select(
            "name",
            "member.field",
            "member.kind",
            when(member["kind"] == "string", member["text"]).alias("text_value"),
            member_to_json(member).alias("json"),
        )

    return union_labelled(
        "feed", {feed.name: read_undeclared_fields(feed) for feed in FEEDS}
    )


def dataset_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the names in the first five rows of each public dataset.

    Rows are sorted by name in code point order, so the preview is deterministic.
    """
    release = _ensure_datasets(spark, data_dir, output, SERVED_DATASET_KEYS).latest()
    previews = {
        name: preview(release, name).select(
            "row_no",
            *(col(old).alias(new) for old, new in zip(keys, ("name", "other_name"))),
        )
        for name, keys in SERVED_DATASET_KEYS.items()
    }
    return union_labelled("dataset", previews)


def airport_map_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the map dashboard columns for all processed airports, with or without coordinates."""
    store = _ensure_datasets(spark, data_dir, output, [AIRPORTS.processed])
    airports = read_served(store.latest(), AIRPORTS.processed)
    return airports.select("latitude", "longitude", "name", "country")


def obstacle_paged_export(
    spark: SparkSession, data_dir: str, output: str | None = None, page_size: int = 1000
) -> DataFrame:
    """Export processed obstacles as one JSON document per page; return each item's page and index.

    Items are sorted by name across pages, so clients can fetch any page independently.
    ``page_no`` is 1-based and ``item_no`` is 0-based.
    """
    store = _ensure_datasets(spark, data_dir, output, [OBSTACLES.processed])
    pages = paginate(read_served(store.latest(), OBSTACLES.processed), page_size)
    exported = store.replace("obstacle_pages_json", pages, format="json")
    return exported.select("page", "totalPages", posexplode("items")).select(
        "col.name",
        "col.type",
        col("page").alias("page_no"),
        col("pos").alias("item_no"),
        col("totalPages").alias("total_pages"),
    )


def stored_documents_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    collection: Feed = AIRPORTS,
) -> DataFrame:
    """Export a stored collection as JSON without ``doc_id`` and return the exported documents.

    Documents are not cleaned or deduplicated, even if they are identical once the ID is dropped.
    """
    documents = read_documents(spark, data_dir, collection).drop("doc_id")
    return Store(spark, output).replace(
        f"{collection.feature}_docs_json", documents, format="json"
    )
