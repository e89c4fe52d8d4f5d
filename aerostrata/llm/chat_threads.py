"""Thread and format chat messages by linking quotes to their source messages.

Quoted sentences are hashed and joined to the earlier messages in the same conversation that contain
them. This identifies each message's parent; a message without quotes replies to the previous one.
Quotes are then stripped, and messages are put in reply order: a depth-first traversal of the reply
tree that visits the oldest reply first.

Each message remains a separate row, so no task has to hold a whole conversation in memory, and the
texts are shuffled at most once. Quotes are extracted first: if there are few enough to broadcast,
sentences that match no quote are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from aerostrata.llm.batches import limit_arrow_batch_size
from aerostrata.llm.quotes import PASSAGES_SCHEMA, own_texts, passages
from aerostrata.llm.salting import lookup_join, salted_join
from aerostrata.llm.text import to_valid_utf8, text_or_empty
from aerostrata.operators.ordered import with_running_aggregates_chunked
from aerostrata.scratch import checkpoint_with_metrics, write_scratch_table

# ChatML message template, with placeholders for the role and the text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"


def thread_messages(messages: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Link, order and format ``messages`` (``conv_id``, integer ``turn``, ``role``, ``text``).

    Returns one row per message: ``conv_id``, its zero-based ``position`` in reply order, ``turn``,
    ``role``, the ``parent_turn`` it replies to, ``text`` with quotes stripped, the number of
    ``quoted_passages``, how many of those are ``linked_passages``, and ``formatted``. To rebuild a
    conversation, concatenate its formatted messages in position order.

    A quoted sentence is attributed to the latest earlier message that contains it unquoted. If
    several messages are quoted, the parent is chosen by outermost quote level, then amount quoted,
    then recency. A quote with no source is still stripped, but creates no link.

    Null text is treated as empty, texts are never truncated, and a null role is formatted as
    ``UNKNOWN_ROLE``. Messages with a null ``conv_id`` form one conversation. Null turns sort last,
    and ties on turn are broken by role and text hash. Duplicate rows count once. Other columns are
    ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(messages.sparkSession)
    keyed = messages.select(*_message_key(), to_valid_utf8("text").alias("text"))
    message_counts = keyed.groupBy("chat", "message").agg(count("*").alias("repeats"))
    linked = message_counts.join(
        _resolve_quoted_parents(keyed), ["chat", "message"], "left"
    )
    numbered = with_running_aggregates_chunked(
        write_scratch_table(linked),
        ["chat"],
        ["message"],
        sums={"number": lit(1)},
        maxima={"previous": col("message")},
    )
    replies = write_scratch_table(
        numbered.withColumn("parent", coalesce("parent", "previous"))
    )

    role = coalesce("role", lit(UNKNOWN_ROLE))
    return (
        _with_thread_positions(keyed, _with_reply_order(replies))
        .select(
            "chat.conv_id",
            "place.position",
            "message.turn",
            "message.role",
            "place.parent_turn",
            arrow_udf(own_texts, "string")("text").alias("text"),
            "place.quoted_passages",
            "place.linked_passages",
        )
        .withColumn("formatted", format_string(template, role, "text"))
    )


def _with_thread_positions(keyed: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return each distinct message's text with its thread metadata (``place``) from ``ordered``.

    By default, a message has no quotes, replies to the previous turn and has its turn as position.
    Only exceptions are joined back, so the texts are not shuffled if there are few exceptions and
    no duplicates.
    """

    def thread_info(
        position: Column, parent_turn: Column, quoted: Column, linked: Column
    ) -> Column:
        return struct(
            position.cast("long").alias("position"),
            parent_turn.alias("parent_turn"),
            zeroifnull(quoted).cast("long").alias("quoted_passages"),
            zeroifnull(linked).cast("long").alias("linked_passages"),
        )

    turn = col("message.turn")
    has_duplicates = col("repeats") > 1
    default = thread_info(turn, when(turn > 0, turn - 1), lit(0), lit(0))
    actual = thread_info(
        *map(col, ("position", "parent.turn", "quoted_passages", "linked_passages"))
    )
    exception_rows = ordered.filter(has_duplicates | ~actual.eqNullSafe(default))
    exceptions = checkpoint_with_metrics(
        exception_rows.select("chat", "message", "repeats", actual.alias("place")),
        repeated=count_if(has_duplicates),
    )
    # Materialized keys have nullable fields. Cast now, as a cast in the join would reshuffle texts.
    texts = keyed.withColumn(
        "message", col("message").cast(ordered.schema["message"].dataType)
    )
    if exceptions.metrics["repeated"]:
        texts = texts.groupBy("chat", "message").agg(F.min("text").alias("text"))
    overrides = (
        exceptions.for_join if exceptions.is_small else exceptions.rows.hint("merge")
    )
    joined = texts.join(overrides, ["chat", "message"], "left")
    return joined.withColumn("place", coalesce("place", default))


def _message_key() -> tuple[Column, Column]:
    """Build the non-null join keys ``chat`` and ``message``; the latter sorts in turn order."""
    message = struct(
        isnull("turn").alias("is_unplaced"),
        "turn",
        col("role").cast("string").alias("role"),
        xxhash64(text_or_empty("text")).alias("text_hash"),
    )
    return struct("conv_id").alias("chat"), message.alias("message")


def _explode_sentences(keyed: DataFrame) -> DataFrame:
    parsed = keyed.withColumn("said", arrow_udf(passages, PASSAGES_SCHEMA)("text"))
    return parsed.select("chat", "message", inline_outer("said"))


def _resolve_quoted_parents(keyed: DataFrame) -> DataFrame:
    """Return the quoted ``parent`` and the passage counts for each message that has quotes."""
    quoted = _explode_sentences(keyed.filter(col("text").contains(">"))).filter(
        "level > 0"
    )
    quote_keys = checkpoint_with_metrics(quoted.select("chat", "hash").distinct())
    # A salted join scans its input twice, and materializing is cheaper than parsing again.
    sentences = (
        _explode_sentences(keyed)
        if quote_keys.is_small
        else write_scratch_table(_explode_sentences(keyed))
    )
    matched = lookup_join(sentences, quote_keys, ["chat", "hash"], "message").distinct()
    # A running maximum matches each quote to a single source, even if the sentence occurs often.
    quotes = with_running_aggregates_chunked(
        write_scratch_table(matched.withColumn("is_original", col("level") == 0)),
        ["chat", "hash"],
        ["message", "is_original"],
        maxima={"source": when(col("is_original"), col("message"))},
    ).filter("NOT is_original")

    sources = quotes.groupBy("chat", "message", "source").agg(
        count("*").alias("passages"),
        struct(-F.min("level"), F.sum("weight")).alias("claim"),
    )
    is_linked = isnotnull("source")
    return sources.groupBy("chat", "message").agg(
        max_by("source", struct(is_linked, "claim", "source")).alias("parent"),
        F.sum("passages").alias("quoted_passages"),
        F.sum(when(is_linked, col("passages"))).alias("linked_passages"),
    )


def _with_reply_order(replies: DataFrame) -> DataFrame:
    """Add each message's ``position`` in a depth-first traversal of its chat's reply tree.

    A branch is a run of messages that each reply to the previous one, keyed by its first
    ``number``. Branches are contiguous in the traversal, so only their offsets need computing.
    """
    is_fork = col("parent") != col("previous")
    if replies.filter(is_fork).isEmpty():
        return replies.withColumn("position", col("number"))
    branch_start = when(is_fork, col("number"))
    running = with_running_aggregates_chunked(
        replies, ["chat"], ["number"], maxima={"branch": branch_start}
    )
    messages = write_scratch_table(
        running.withColumn("branch", coalesce(branch_start, "branch", lit(0)))
    )

    lengths = messages.groupBy("chat", "branch").agg(count("*").alias("size"))
    parents = messages.selectExpr(
        "chat", "message AS parent", "number AS fork_at", "branch AS above"
    )
    forks = messages.filter(is_fork).select("chat", "branch", "parent")
    forks = salted_join(forks, parents, ["chat", "parent"], "branch").drop("parent")
    offsets = _compute_branch_offsets(
        write_scratch_table(forks), write_scratch_table(lengths)
    )
    joined = salted_join(messages, offsets, ["chat", "branch"], "number", "left")
    return joined.withColumn(
        "position", zeroifnull("start") + col("number") - col("branch")
    )


def _compute_branch_offsets(forks: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compute the ``start`` of each branch that forks from branch ``above`` at message ``fork_at``.

    Uses pointer doubling to accumulate sizes up the tree and offsets down it, so the number of
    passes is logarithmic in the tree depth.
    """

    def join_ancestor_value(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
        lookup = values.select(
            "chat", col("branch").alias("above"), col(column).alias("value")
        )
        return salted_join(df, lookup, ["chat", "above"], "branch")

    def sum_by_branch(
        values: DataFrame, increments: DataFrame, column: str
    ) -> DataFrame:
        sums = (
            values.union(increments)
            .groupBy("chat", "branch")
            .agg(F.sum(column).alias(column))
        )
        return write_scratch_table(sums)

    ancestor_levels = []
    ancestors = forks.select("chat", "branch", "above")
    sizes = lengths
    while not ancestors.isEmpty():
        ancestor_levels.append(ancestors)
        descendant_sizes = sizes.join(ancestors, ["chat", "branch"]).select(
            "chat", "above", "size"
        )
        sizes = sum_by_branch(sizes, descendant_sizes, "size")
        next_level = join_ancestor_value(ancestors, ancestors, "above").selectExpr(
            "chat", "branch", "value AS above"
        )
        ancestors = write_scratch_table(next_level)

    # When backtracking along a branch, the traversal visits forks from later messages first.
    siblings = join_ancestor_value(forks, lengths, "size").join(
        sizes, ["chat", "branch"]
    )
    offsets = with_running_aggregates_chunked(
        write_scratch_table(siblings.withColumn("backwards", -col("fork_at"))),
        ["chat", "above"],
        ["backwards", "branch"],
        sums={"passed": col("size")},
    ).selectExpr("chat", "branch", "value + passed AS start")
    for ancestors in ancestor_levels:
        inherited = join_ancestor_value(ancestors, offsets, "start").select(
            "chat", "branch", "value"
        )
        offsets = sum_by_branch(offsets, inherited, "start")
    return offsets
