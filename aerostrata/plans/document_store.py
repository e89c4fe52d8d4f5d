"""Run the medallion pipeline and load each dataset into a document database collection."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerostrata.feeds import FEEDS, Feed
from aerostrata.layers.gold import GOLD_DATASETS
from aerostrata.operators.grouped import union_labelled
from aerostrata.plans.medallion import DATASETS, run_medallion
from aerostrata.session import parallel_map
from aerostrata.sources.connectors import DocumentDatabase, DocumentFolder
from aerostrata.sources.store import Release, Store
from aerostrata.sources.tables import read_topics

Database = DocumentDatabase | DocumentFolder


def load_collections(release: Release, database: Database) -> None:
    """Overwrite the collection of the same name for each raw, processed and gold dataset."""
    names = [name for name in DATASETS if name in release]
    parallel_map(
        release.store.spark,
        lambda name: database.replace(name, release.read(name)),
        names,
    )


def run_into_database(
    topics: dict[Feed, DataFrame], store: Store, database: Database
) -> None:
    """Rebuild all layers in ``store`` before overwriting the database's eight collections."""
    load_collections(run_medallion(topics, store), database)


def export_collections(
    database: Database, names: Sequence[str], store: Store, compression: str = "gzip"
) -> Release:
    """Export each collection as JSON without document ids, overwriting ``<name>_documents``.

    Set ``compression`` to 'none' for uncompressed files, which are several times larger.
    """
    with store.release() as draft:
        documents = {
            f"{name}_documents": database.read(store.spark, name) for name in names
        }
        draft.replace_all(documents, format="json", compression=compression)
    return draft


def document_store_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_until: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Run an initial load into a document store, reload it from the full topics, and export it.

    Returns the documents read back from the export: ``json`` for raw, ``name`` for processed, and
    both names and the distance for gold. The reload fully overwrites the initial load.
    """
    topics = read_topics(spark, data_dir)
    store = Store(spark, output)
    database = DocumentFolder(f"{store.root}/_collections")
    initial_topics = {
        feed: df.filter(col("msg_time") < first_load_until)
        for feed, df in topics.items()
    }
    for snapshot in (initial_topics, topics):
        run_into_database(snapshot, store, database)
    release = export_collections(database, DATASETS, store)

    projections = {feed.raw: ["json"] for feed in FEEDS} | {
        feed.processed: ["name"] for feed in FEEDS
    }
    for gold in GOLD_DATASETS:
        name_exprs = ["airport_name AS name", f"{gold.other_name} AS other_name"]
        projections[gold.name] = [*name_exprs, "distance_km"]
    exported = {
        name: release.read(f"{name}_documents").selectExpr(projections[name])
        for name in projections
    }
    return union_labelled("collection", exported)
