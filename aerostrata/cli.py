"""The command line: ``python -m aerostrata``, or ``spark-submit aerostrata/__main__.py``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from aerostrata.feeds import FEEDS, Feed
from aerostrata.jobs import JOBS, get_job_summary
from aerostrata.layers.gold import AIRPORT_AIRSPACES, AIRPORT_OBSTACLES
from aerostrata.operators.grouped import union_labelled
from aerostrata.plans import document_store, flat, medallion, polls, serving
from aerostrata.session import ROCKSDB_STATE_SETTINGS, build_session
from aerostrata.sources.connectors import Broker, DocumentDatabase
from aerostrata.sources.landing import read_landing
from aerostrata.sources.store import Store
from aerostrata.sources.tables import read_responses, read_topics, read_message_stream
from aerostrata.streaming import alerts, ingest, monitoring

STREAMS = {
    "medallion": ingest.medallion_stream,
    "raw": ingest.raw_stream,
    "bounded_raw": ingest.bounded_raw_stream,
    "moves": alerts.moves_stream,
    "sessions": monitoring.sessions_stream,
    "throughput": monitoring.throughput_stream,
}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        settings=ROCKSDB_STATE_SETTINGS
    )


def _create_broker(options: Namespace) -> Broker:
    return Broker(options.kafka, options.topic_prefix)


def _load_topics(spark: SparkSession, options: Namespace) -> dict[Feed, DataFrame]:
    if options.kafka:
        return {feed: _create_broker(options).read(spark, feed.name) for feed in FEEDS}
    if options.landing:
        return {
            feed: read_landing(spark, f"{options.landing}/{feed.name}")
            for feed in FEEDS
        }
    return read_topics(spark, options.data)


def run(options: Namespace) -> None:
    """Rebuild the raw, processed and gold datasets from the earliest message on."""
    store = Store(_get_or_create_session(), options.store)
    topics = _load_topics(store.spark, options)
    if options.flat:
        release = flat.run_flat(topics, store)
    else:
        gold = (
            replace(AIRPORT_AIRSPACES, radius_km=options.airspace_km),
            replace(AIRPORT_OBSTACLES, radius_km=options.obstacle_km),
        )
        release = medallion.run_medallion(
            topics, store, gold=gold, run_id=options.run_id
        )
    if options.mongo_database:
        document_store.load_collections(
            release, DocumentDatabase(options.mongo_database)
        )
    print(f"published release {release.number} of {store.root}")


def stream(options: Namespace) -> None:
    """Keep datasets up to date as messages arrive, continuing from the saved progress."""
    store = Store(_get_or_create_session(), options.store)

    def messages(feed: Feed) -> DataFrame:
        if options.kafka:
            return _create_broker(options).read(store.spark, feed.name, streaming=True)
        return read_message_stream(store.spark, f"{options.folder}/{feed.name}")

    topics = union_labelled("feed", {feed.name: messages(feed) for feed in FEEDS})
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    STREAMS[options.stream](topics, store).trigger(**trigger).start().awaitTermination()


def publish(options: Namespace) -> None:
    """Turn new poll responses into messages, and send those to Kafka if a broker is named."""
    store = Store(_get_or_create_session(), options.store)
    responses = read_responses(store.spark, options.data)
    (polls.publish_pages if options.whole_pages else polls.publish_items)(
        responses, store
    )
    if options.kafka:
        outbox = polls.PAGE_OUTBOX if options.whole_pages else polls.ITEM_OUTBOX
        polls.deliver(store, outbox, _create_broker(options))


def export(options: Namespace) -> None:
    """Export the five public datasets as JSON folders, or as MongoDB collections."""
    store = Store(_get_or_create_session(), options.store)
    if options.mongo_database:
        serving.mirror_served(store.latest(), DocumentDatabase(options.mongo_database))
        return
    release = serving.export_served(store)
    for name in serving.SERVED_DATASET_KEYS:
        print(name, *release.folders(f"{name}_json"))


def dump(options: Namespace) -> None:
    """Export MongoDB collections as they stand, as JSON folders without the database's ids."""
    store = Store(_get_or_create_session(), options.store)
    database = DocumentDatabase(options.mongo_database)
    release = document_store.export_collections(database, options.collections, store)
    for name in options.collections:
        print(name, *release.folders(f"{name}_documents"))


def show(options: Namespace) -> None:
    """Count the rows of every stored dataset, or show the first rows of a public one."""
    release = Store(_get_or_create_session(), options.store).latest()
    if options.dataset:
        serving.preview(release, options.dataset, options.rows).show(options.rows)
    else:
        names = sorted(release.datasets) or medallion.DATASETS
        medallion.count_stored_rows(release, names).show(len(names), truncate=False)


def job(options: Namespace) -> None:
    """Run one job of the catalogue over a folder of input tables."""
    result = JOBS[options.name](
        _get_or_create_session(), options.data, **dict(options.set)
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def jobs(_: Namespace) -> None:
    """List the catalogue of jobs."""
    for name in sorted(JOBS):
        print(f"{name}: {get_job_summary(JOBS[name])}")


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aerostrata")
    commands = parser.add_subparsers(required=True)

    def command(action, *, with_store: bool = True) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        if with_store:
            own.add_argument(
                "--store", required=True, help="the root folder of the datasets"
            )
        return own

    def add_kafka(own: ArgumentParser, sources) -> None:
        sources.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        own.add_argument(
            "--topic-prefix", default="", help="what precedes the feed in a topic name"
        )

    own = command(run)
    sources = own.add_mutually_exclusive_group(required=True)
    sources.add_argument("--data", help="a folder of input tables")
    sources.add_argument(
        "--landing", help="a folder with one folder of JSON-lines files per feed"
    )
    add_kafka(own, sources)
    own.add_argument(
        "--flat", action="store_true", help="flat raw documents and no gold layer"
    )
    own.add_argument(
        "--run-id", help="a name under which a stopped run can be continued"
    )
    own.add_argument(
        "--mongo-database", help="also load every layer into this database"
    )
    own.add_argument("--airspace-km", type=float, default=AIRPORT_AIRSPACES.radius_km)
    own.add_argument("--obstacle-km", type=float, default=AIRPORT_OBSTACLES.radius_km)

    own = command(stream)
    own.add_argument("stream", choices=STREAMS)
    sources = own.add_mutually_exclusive_group(required=True)
    sources.add_argument(
        "--folder", help="a folder with one folder of Parquet messages per feed"
    )
    add_kafka(own, sources)
    own.add_argument(
        "--every", help="an interval such as '6 minutes'; without it, stop when done"
    )

    own = command(publish)
    own.add_argument("--data", required=True, help="a folder of input tables")
    own.add_argument(
        "--whole-pages", action="store_true", help="one message per response"
    )
    add_kafka(own, own)

    command(export).add_argument(
        "--mongo-database", help="its address is a session setting"
    )

    own = command(dump)
    own.add_argument("collections", nargs="+", metavar="COLLECTION")
    own.add_argument(
        "--mongo-database", required=True, help="its address is a session setting"
    )

    own = command(show)
    own.add_argument("dataset", nargs="?", choices=serving.SERVED_DATASET_KEYS)
    own.add_argument("--rows", type=int, default=5)

    own = command(job, with_store=False)
    own.add_argument("name", choices=JOBS, metavar="NAME")
    own.add_argument("--data", required=True, help="a folder of input tables")
    own.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    own.add_argument(
        "--result", help="a new folder for the result; without it, show some rows"
    )

    command(jobs, with_store=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.action(options)
