"""Producer jobs that convert poll responses and stored documents into messages.

Messages are written to an *outbox*: a stored dataset partitioned by topic. It contains the columns
that ``deliver`` sends to a broker (``topic``, and binary ``key`` and ``value``), plus the
``release_no`` of the release that added each message.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    exists,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    zeroifnull,
)

from aerostrata.feeds import FEEDS, OBSTACLES, Feed
from aerostrata.functions.binding import let, once
from aerostrata.functions.json_text import (
    extract_array_objects,
    parse_json_strict,
    decode_utf8,
)
from aerostrata.plans.medallion import run_medallion
from aerostrata.plans.serving import export_served, read_exported_pairs
from aerostrata.scratch import cut_lineage
from aerostrata.session import run_concurrently
from aerostrata.sources.connectors import Broker
from aerostrata.sources.store import Release, Store
from aerostrata.sources.tables import read_documents, read_responses

PAGE_OUTBOX = "page_outbox"
ITEM_OUTBOX = "item_outbox"
DOCUMENT_OUTBOX = "document_outbox"
REJECTED_RESPONSES = "responses_rejected"


def _is_successful() -> Column:
    return coalesce(col("status_code").between(200, 299), lit(False))


def _get_pending_responses(
    responses: DataFrame, release: Release, *datasets: str
) -> DataFrame:
    """Deduplicate responses and exclude those already written to any of the given datasets."""
    for name in datasets:
        if name in release:
            processed_ids = release.read(name).select("response_id").distinct()
            responses = responses.distinct().join(processed_ids, "response_id", "anti")
    return responses.distinct()


def publish_pages(responses: DataFrame, store: Store) -> DataFrame:
    """Idempotently append each successful response body to the page outbox; return the outbox."""
    successful = responses.filter(_is_successful() & isnotnull("body"))
    with store.release() as draft:
        messages = _get_pending_responses(successful, draft, PAGE_OUTBOX).select(
            "response_id",
            col("feed").alias("topic"),
            lit(None).cast("binary").alias("key"),
            col("body").cast("binary").alias("value"),
            lit(draft.number).alias("release_no"),
        )
        draft.append(PAGE_OUTBOX, messages, slice_by=col("topic"))
    return draft.read(PAGE_OUTBOX)


def publish_items(responses: DataFrame, store: Store) -> DataFrame:
    """Idempotently append each page's items to the item outbox, keyed by name; return the outbox.

    Invalid responses are quarantined as 'failed', 'no_body', 'corrupt' or 'no_items'.
    """
    body = col("body")
    parse_error = let(
        parse_json_strict(body, "struct<items: string>"),
        lambda page: when(isnull(page), "corrupt"),
    )
    error = (
        when(~_is_successful(), "failed")
        .when(isnull(body), "no_body")
        .otherwise(parse_error)
    )
    with store.release() as draft:
        validated = _get_pending_responses(
            responses, draft, ITEM_OUTBOX, REJECTED_RESPONSES
        ).select("*", once(fault=error, items=extract_array_objects(body, "items")))
        reason = coalesce("fault", when(isnull("items"), "no_items"))
        pages = cut_lineage(
            validated.withColumns(
                {"reason": reason, "body": when(isnotnull(reason), body)}
            )
        )
        messages = (
            pages.filter(isnull("reason"))
            .select("*", posexplode("items").alias("item_no", "item"))
            .filter(isnotnull("item"))
            .select(
                "response_id",
                "item_no",
                "fetched_at",
                col("feed").alias("topic"),
                from_json("item", "name string")["name"].cast("binary").alias("key"),
                col("item").cast("binary").alias("value"),
                lit(draft.number).alias("release_no"),
            )
        )
        rejected = pages.filter(isnotnull("reason")).select(
            *responses.columns, "reason"
        )
        run_concurrently(
            store.spark,
            lambda: draft.append(ITEM_OUTBOX, messages, slice_by=col("topic")),
            lambda: draft.append(REJECTED_RESPONSES, rejected),
        )
    return draft.read(ITEM_OUTBOX)


def outbox_to_topics(outbox: DataFrame) -> dict[Feed, DataFrame]:
    """Convert the item outbox into the per-feed topic DataFrames that the main job reads.

    Messages are ordered by time, offset and partition, which are mapped from ``fetched_at``,
    ``response_id`` and ``item_no`` respectively.
    """
    messages = outbox.selectExpr(
        "topic",
        "fetched_at AS msg_time",
        "response_id AS msg_offset",
        "bigint(item_no) AS msg_partition",
        "value AS msg_value",
    )
    return {feed: messages.filter(col("topic") == feed.name) for feed in FEEDS}


def run_from_polls(responses: DataFrame, store: Store) -> Release:
    """Publish the items of new responses, rebuild all layers from the topics, and export them."""
    run_medallion(outbox_to_topics(publish_items(responses, store)), store)
    return export_served(store)


def deliver(store: Store, outbox: str, broker: Broker) -> None:
    """Send an outbox's new messages to the broker.

    Delivery is at-least-once: progress is committed after sending, so a failure in between causes
    the next run to resend the messages.
    """
    with store.release() as draft:
        last_sent_release = draft.progress.get(f"deliver:{outbox}", 0)
        broker.publish(draft.read(outbox).filter(col("release_no") > last_sent_release))
        draft.progress[f"deliver:{outbox}"] = draft.number


def to_messages(documents: DataFrame, topic: str) -> DataFrame:
    """Serialize each row as a JSON message keyed by name."""
    return documents.select(
        lit(topic).alias("topic"),
        col("name").cast("binary").alias("key"),
        to_json(struct("*"), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
    )


def poll_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each successful poll response as one message and return the stored messages.

    The body is neither validated nor split. Reruns with the same ``output`` are idempotent.
    """
    outbox = publish_pages(read_responses(spark, data_dir), Store(spark, output))
    return outbox.select(
        "response_id", "topic", decode_utf8(col("value")).alias("json")
    )


def poll_split_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each item in the poll responses as a message and return the stored messages.

    The main job expects one record per message. Invalid responses are written to
    ``responses_rejected``, and a truncated page yields no items.
    """
    return publish_items(read_responses(spark, data_dir), Store(spark, output)).select(
        "response_id",
        "item_no",
        "topic",
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("json"),
    )


def poll_to_gold_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from poll responses to served JSON and return the exported gold documents.

    The latest fetched item per name is kept, even if its poll is incomplete. Invalid responses and
    items without a name are quarantined. Reruns with the same ``output`` are idempotent.
    """
    return read_exported_pairs(
        run_from_polls(read_responses(spark, data_dir), Store(spark, output))
    )


def obstacle_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored obstacles to backfill their topic and return the decoded messages.

    Each document becomes one message, keyed by name, and round-trips without loss.
    """
    documents = read_documents(spark, data_dir, OBSTACLES)
    outbox = Store(spark, output).replace(
        DOCUMENT_OUTBOX, to_messages(documents, OBSTACLES.name), slice_by=col("topic")
    )
    decoded = outbox.select(
        decode_utf8(col("key")).alias("msg_key"),
        inline(array(from_json(decode_utf8(col("value")), documents.schema))),
    )
    return decoded.select("doc_id", "msg_key", *OBSTACLES.fields)


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each poll's page and item counts with the totals reported by the provider.

    If a page was fetched more than once, the latest valid response is used.
    """
    page_fields = ("page", "totalPages", "totalCount")
    schema = (
        "struct<items: array<string>, "
        + ", ".join(f"{c}: bigint" for c in page_fields)
        + ">"
    )

    def extract_page_metadata(body: Column) -> Column:
        values = [body[field] for field in page_fields] + [array_size(body["items"])]
        aliased = (
            value.alias(name) for name, value in zip((*page_fields, "items"), values)
        )
        return when(~exists(array(*values), isnull), struct(*aliased))

    page_metadata = let(
        parse_json_strict(col("body"), schema, allow_mistyped=True),
        extract_page_metadata,
    )
    poll_keys = ["poll_id", "feed"]
    order_columns = ["fetched_at", "response_id"]
    responses = (
        read_responses(spark, data_dir)
        .select(
            *poll_keys,
            *order_columns,
            once(usable=when(_is_successful(), page_metadata)),
        )
        .select(*poll_keys, *order_columns, "usable.*")
        .distinct()
    )
    # Invalid responses have a null page, so they form one group per poll.
    pages = responses.groupBy(*poll_keys, "page").agg(
        count("*").alias("fetches"),
        F.max(struct(*order_columns, "items", "totalPages", "totalCount")).alias(
            "latest"
        ),
    )
    latest_metadata = F.max(when(isnotnull("page"), col("latest")))
    polls = pages.groupBy(*poll_keys).agg(
        F.sum("fetches").alias("responses"),
        zeroifnull(F.sum(when(isnull("page"), col("fetches")))).alias("failed"),
        count("page").alias("pages"),
        zeroifnull(F.sum("latest.items")).alias("item_count"),
        latest_metadata["totalPages"].alias("expected_pages"),
        latest_metadata["totalCount"].alias("expected_items"),
    )
    return polls.withColumn(
        "complete", expr("pages <=> expected_pages AND item_count <=> expected_items")
    )
