"""Mix sources to target weights using capped water-filling.

Each source gets a share of the word budget proportional to its weight, up to a maximum number of
epochs. Sources over the limit are capped and their excess is redistributed to the others by
weight, until every target is feasible. Each source is then repeated for a whole number of epochs,
plus a partial epoch that samples documents in seeded hash order to get as close as possible to
its target.

Neither a source's documents nor the list of sources is collected on one node, and the text is only
shuffled if there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from aerostrata.llm.documents import document_key
from aerostrata.llm.salting import lookup_join
from aerostrata.llm.text import text_or_empty, words
from aerostrata.operators.grouped import union_all
from aerostrata.operators.ordered import with_row_index
from aerostrata.scratch import write_scratch_table

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

MAX_EPOCHS = 3.0
# Bit width of the sampling hash (``draw``), and the bits resolved per pass of the cutoff search.
_DRAW_BITS = 56
_DIGIT_BITS = 8


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. A None key matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", isnull("source"))
        ranked, _ = with_row_index(flagged, ["is_unnamed", "source"])
        weight = lit(list(weights))[(col("row_index") % len(weights)).cast("int")]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def allocate_copies(
    docs: DataFrame,
    weighting: Weighting,
    budget_fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a budget of ``budget_fraction`` times the total words.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, the source's ``target``, ``copies`` and the words ``taken``.
    Each source is within half a document of its target, and the result depends on the seed but
    not on the partitioning. If all sources are capped, the mix stays below the budget.

    Null text counts as zero words, and a null source is treated as a separate source. Sources with
    no words are not sampled. Long texts are not truncated. Duplicate rows are all counted and get
    the same copy count. Ids may be null or non-unique. Other columns are ignored, and empty input
    returns an empty result.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    plan = _build_sampling_plan(doc_sizes, weighting, budget_fraction, max_epochs)
    return _with_copy_counts(doc_sizes, plan).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count that ``allocate_copies`` assigns."""
    plan = _build_sampling_plan(
        _compute_document_sizes(docs, seed), weighting, budget_fraction, max_epochs
    )
    allocations = _with_copy_counts(
        docs.select(struct("*").alias("row"), *_sampling_keys(seed)), plan
    )
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return allocations.select("row", explode(repeats)).select("row.*")


def allocate_by_water_filling(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``."""
    sources = write_scratch_table(sources)
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = (budget_fraction * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_keys(seed: int) -> tuple[Column, Column]:
    """Return a non-null join key for the source and a seeded hash that sets the sampling order."""
    source_key = struct(col("source").cast("string").alias("source"))
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(seed), document_key()), 64 - _DRAW_BITS
    )
    return source_key.alias("origin"), sampling_hash.alias("draw")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    n_words = size(words(text_or_empty("text"))).cast("long")
    return write_scratch_table(
        docs.select("doc_id", n_words.alias("size"), *_sampling_keys(seed))
    )


def _build_sampling_plan(
    doc_sizes: DataFrame,
    weighting: Weighting,
    budget_fraction: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's full ``epochs`` and the hash ``cutoff`` below which a row gets an extra copy."""
    sources = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = allocate_by_water_filling(
        weighting(sources), budget_fraction, max_epochs
    ).select(
        struct("source").alias("origin"),
        "source_size",
        "target",
        expr("bigint(round(target)) DIV greatest(source_size, 1)").alias("epochs"),
        expr("bigint(round(target)) % greatest(source_size, 1)").alias("missing"),
    )
    cutoffs = _compute_cutoffs(
        doc_sizes, targets.filter(col("missing") > 0).select("origin", "missing")
    )
    return targets.drop("missing").join(cutoffs, "origin", "left").fillna({"cutoff": 0})


def _compute_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash cutoff for each source whose sample is closest to ``missing`` words.

    Computes a weighted quantile by radix selection: each pass sums document sizes by the next digit
    of the hash and narrows the search to the bucket where the cumulative sum exceeds ``missing``.
    """
    pending = remainders.withColumn("prefix", lit(0).cast("long"))
    cutoff_dfs = []
    for shift in range(_DRAW_BITS, 0, -_DIGIT_BITS):
        prefixed = doc_sizes.withColumn("prefix", shiftright("draw", shift))
        histogram = (
            lookup_join(prefixed, pending, ["origin", "prefix"], "draw")
            .groupBy(
                "origin",
                "missing",
                shiftright("draw", shift - _DIGIT_BITS).alias("prefix"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("origin").orderBy("prefix")
        ) - col("size")
        bucket_remainders = histogram.withColumn(
            "missing", col("missing") - preceding_size
        )
        cutoff_buckets = write_scratch_table(
            bucket_remainders.filter("missing >= 0 AND missing < size")
        )
        cutoff = col("low") + (2 * col("missing") >= col("size")).cast("long")
        cutoff_dfs.append(
            cutoff_buckets.filter("low = high").select("origin", cutoff.alias("cutoff"))
        )
        pending = cutoff_buckets.filter("low < high").select(
            "origin", "missing", "prefix"
        )
        if pending.isEmpty():
            break
    return union_all(cutoff_dfs)


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    copies = col("epochs") + (col("draw") < col("cutoff")).cast("long")
    return lookup_join(df, plan, ["origin"], "draw").withColumn("copies", copies)
