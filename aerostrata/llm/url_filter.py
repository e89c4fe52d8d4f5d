"""Filter URLs using explicit rules and a learned tree of path templates.

Each host's paths form a tree of segments. Variable segments (numbers, identifiers and rare values)
are replaced with wildcards. Sibling branches with similar rates of bad pages are then merged level
by level to pool their labels, producing templates such as ``/*/tag/{n}``. A template is blocked if
its purity, the fraction of its labelled pages that are good, is low after hierarchical smoothing:
each template is smoothed towards its host, and each host towards the whole crawl.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from aerostrata.llm.salting import lookup_join
from aerostrata.llm.text import url_host, url_path
from aerostrata.scratch import checkpoint_with_metrics, write_scratch_table

ALLOW, BLOCK = "allow", "block"
MIN_PURITY = 0.35
# A segment becomes a wildcard if fewer than this many pages on its host have it at the same depth.
MIN_PAGES = 3
# Smoothing weight of the host or crawl prior, as a pseudo-count of labels.
_PRIOR_LABELS = 5.0
# Chi-squared critical value for comparing two proportions at the 5% significance level.
_CHI_SQUARED_THRESHOLD = 3.84
_WILDCARD = "*"
_COUNT_COLUMNS = ("pages", "labels", "good")


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_purity: float = MIN_PURITY,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Allow or block each row of ``pages``: ``page_id``, ``url``, ``is_good`` (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. The
    longest matching rule takes precedence, with ties broken by rule order. If no rule matches, the
    template's purity determines the verdict.

    Null URLs and URLs without ``://`` have an empty host and path, and are scored as one group.
    Paths are never truncated. If there are no labels, all purities are 1. A purity equal to the
    threshold is allowed. Duplicate rows are preserved and each of their labels counts; ids may be
    null or non-unique. Other columns are ignored, and empty input produces an empty result.
    """
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "is_good",
    )
    urls = write_scratch_table(parsed.withColumn("shape", _normalise_path(col("path"))))
    scored = lookup_join(
        urls, infer_path_templates(urls, min_pages), ["host", "shape"], "page_id"
    )
    template_verdict = when(col("purity") < min_purity, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def infer_path_templates(urls: DataFrame, min_pages: int) -> DataFrame:
    """Infer the ``template`` and ``purity`` for each distinct ``host`` and ``shape``."""
    counts = count("*"), count("is_good"), count_if("is_good")
    shapes = write_scratch_table(
        urls.groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumn("shape_id", monotonically_increasing_id())
    )
    generalised = write_scratch_table(_mask_rare_segments(shapes, min_pages))

    label_count, good_count = (
        total or 0 for total in shapes.agg(F.sum("labels"), F.sum("good")).first()
    )
    by_pattern = _build_templates(
        _assign_branches(_sum_counts(generalised, "pattern")),
        (good_count + 1) / (label_count + 1),
    )
    by_shape = lookup_join(generalised, by_pattern, ["host", "pattern"], "shape")
    return by_shape.select("host", "shape", "template", "purity")


def _normalise_path(path: Column) -> Column:
    """Split a path into segments, replacing long hexadecimal ids and numbers with placeholders."""
    masked = regexp_replace(path, r"\b[0-9a-fA-F-]{16,}+\b", "{id}")
    masked = regexp_replace(masked, r"\d+", "{n}")
    return array_remove(split(btrim(masked, lit("/")), "/+"), "")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("host", *keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _mask_rare_segments(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Add a ``pattern`` column: the shape with rare segments replaced by wildcards."""
    # Carry the shape id instead of the full shape to avoid a cost quadratic in path depth.
    passthrough_cols = ["host", "shape_id", *_COUNT_COLUMNS]
    segments = shapes.select(
        *passthrough_cols, posexplode_outer("shape").alias("level", "segment")
    )
    frequent = _sum_counts(segments, "level", "segment").filter(
        col("pages") >= min_pages
    )
    literals = frequent.select(
        "host", "level", "segment", col("segment").alias("literal")
    )
    joined = lookup_join(
        segments, literals, ["host", "level", "segment"], "shape_id", "left"
    )
    entry = struct(
        "level", "segment", coalesce("literal", lit(_WILDCARD)).alias("name")
    )
    entries = sort_array(collect_list(when(isnotnull("level"), entry)))
    shape = entries["segment"].alias("shape")
    pattern = entries["name"].alias("pattern")
    return joined.groupBy(*passthrough_cols).agg(shape, pattern)


def _assign_branches(patterns: DataFrame) -> DataFrame:
    """Add the ``branch`` that each ``pattern`` is merged into, working top-down.

    Only paths with the same host and ``depth`` can merge. Each iteration advances every such group
    to its next ``level`` with siblings. A group is complete when no such level remains.
    """
    initial_cols = {
        "branch": col("pattern"),
        "depth": size("pattern"),
        "level": lit(-1),
    }
    pending = write_scratch_table(patterns.withColumns(initial_cols))
    completed = []
    while (levels := checkpoint_with_metrics(_find_next_merge_levels(pending))).count:
        with_level = lookup_join(
            pending.drop("level"), levels, ["host", "depth"], "pattern", "left"
        )
        with_level = write_scratch_table(with_level)
        completed.append(with_level.filter(isnull("level")))
        pending = write_scratch_table(
            _merge_similar_branches(with_level.filter(isnotnull("level")))
        )
    return reduce(DataFrame.unionByName, completed, pending)


def _find_next_merge_levels(branches: DataFrame) -> DataFrame:
    """Find the next ``level`` with sibling branches for each ``host`` and ``depth``.

    Siblings differ only at that level. The other segments are compared by hash; a collision only
    causes an iteration with nothing to merge.
    """
    segment_hashes = transform("branch", lambda segment, i: xxhash64(segment, i))
    branch_hash = aggregate(
        segment_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    sibling_key = col("whole").bitwiseXOR(xxhash64("name", "at"))
    return (
        branches.withColumn("whole", branch_hash)
        .select(
            "host", "depth", "level", "whole", posexplode("branch").alias("at", "name")
        )
        .filter(col("at") > col("level"))
        .groupBy("host", "depth", "at", sibling_key)
        .agg((F.min("name") < F.max("name")).alias("has_siblings"))
        .filter("has_siblings")
        .groupBy("host", "depth")
        .agg(F.min("at").alias("level"))
    )


def _build_templates(branches: DataFrame, crawl_purity: float) -> DataFrame:
    """Return the merged ``template`` and its smoothed ``purity`` for each ``pattern``."""
    purity = lit(crawl_purity)
    for group in ("host", "branch"):
        _, label_count, good_count = _total_columns(group)
        purity = (good_count + _PRIOR_LABELS * purity) / (label_count + _PRIOR_LABELS)
    template = concat(lit("/"), array_join("branch", "/"))
    return _with_group_totals(branches, "host", "branch").select(
        "host", "pattern", template.alias("template"), purity.alias("purity")
    )


def _merge_similar_branches(branches: DataFrame) -> DataFrame:
    """Set a wildcard at ``level`` in each branch whose purity is similar to its siblings'."""
    level = col("level")
    sibling_pattern = transform(
        "branch", lambda segment, i: when(i == level, _WILDCARD).otherwise(segment)
    )
    with_totals = _with_group_totals(
        branches.withColumn("family", sibling_pattern), "branch", "family"
    )
    (pages, labels, good), (total_pages, total_labels, total_good) = _total_columns(
        "branch"
    ), _total_columns("family")
    # Pearson's chi-squared test of the branch against its siblings; null if either has no labels.
    chi_squared = try_divide(
        total_labels * F.pow(good * total_labels - total_good * labels, 2),
        labels * (total_labels - labels) * total_good * (total_labels - total_good),
    )
    should_merge = (total_pages > pages) & (
        zeroifnull(chi_squared) < _CHI_SQUARED_THRESHOLD
    )
    merged = when(should_merge, col("family")).otherwise(col("branch"))
    return with_totals.withColumn("branch", merged).select(branches.columns)


def _with_group_totals(branches: DataFrame, *groups: str) -> DataFrame:
    """Add page, label and good-label totals for each grouping column, within each host."""
    with_totals = branches
    for group in groups:
        keys = sorted({"host", group})
        sums = (F.sum(name).alias(f"{group}_{name}") for name in _COUNT_COLUMNS)
        with_totals = lookup_join(
            with_totals, branches.groupBy(*keys).agg(*sums), keys, "pattern"
        )
    return with_totals


def _total_columns(group: str) -> list[Column]:
    return [col(f"{group}_{name}").cast("double") for name in _COUNT_COLUMNS]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule string, verdict string>")
    )
