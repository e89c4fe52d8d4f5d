"""Extract the main text of web pages using wrapper induction.

Simple tree matching aligns each page with a sample page from the same host, assigning text nodes to
slots that are consistent across the host's pages. Spark then counts how often each text appears in
each slot across all pages. Constant nodes form the host's template, and the article is extracted
from the slots that vary.

A host's pages are never grouped into a single task: they only share the sample and the counts.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    min_by,
    octet_length,
    struct,
    when,
    xxhash64,
)

from aerostrata.llm.article import extract_article_blocks
from aerostrata.llm.batches import limit_arrow_batch_size
from aerostrata.llm.dom import HEADINGS, TEXT_TAG, Node, parse_html
from aerostrata.llm.salting import lookup_join
from aerostrata.llm.text import url_host, to_valid_utf8
from aerostrata.llm.tree_matching import TreeMatcher
from aerostrata.scratch import write_scratch_table

# A node is constant if it appears on at least this fraction of a host's pages, under two or more
# headlines. This also caps a template at four times the node count of the host's average page.
CONSTANT_FRACTION = 0.25
# A node is site-wide if it appears on nearly all pages, and on enough of them to rule out chance.
SITE_WIDE_FRACTION = 0.9
MIN_SITE_WIDE_PAGES = 8
# Prefer sample pages in this size range, since outliers are often error pages or dumps.
_TYPICAL_PAGE_BYTES = (500, 200_000)
# Size limit of each task's cache of parsed samples, in total characters.
_MAX_CACHED_SAMPLE_CHARS = 4_000_000
# Sentinel key emitted for every page, so its count equals the number of pages.
_ALL_PAGES_KEY = -1
_KEY_LIST_TYPE = pa.list_(pa.int64())


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    The text contains one article block per line and excludes menus, headers, footers, sidebars,
    notices, adverts, forms, scripts and comments. ``template_blocks`` counts the page's constant
    nodes. If ``wrappers`` is not provided, it is induced from ``pages``.

    Null or empty HTML, or a page without an article, produces empty text. Pages are read in full
    regardless of length or depth. Pages without a URL are treated as one host. A host with a single
    page, or only copies of it, has no template. Duplicate rows are preserved, and ids may be null
    or non-unique. Ties between candidate articles go to the first. Other columns are ignored, and
    empty input produces an empty result.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    joined = lookup_join(
        _select_pages_with_host(pages), wrappers, ["host"], "page_id", "left"
    )
    return joined.mapInArrow(
        _extract_article_batches,
        "page_id long, url string, text string, template_blocks long",
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return the ``sample`` page and the ``constant`` and ``site_wide`` node keys per ``host``."""
    nonempty_pages = _select_pages_with_host(pages).filter(col("html") != "")
    is_size_outlier = ~octet_length("html").between(*_TYPICAL_PAGE_BYTES)
    sample = min_by("html", struct(is_size_outlier, xxhash64("html")))
    samples = write_scratch_table(
        nonempty_pages.groupBy("host").agg(sample.alias("sample"))
    )

    shared_nodes = write_scratch_table(
        lookup_join(nonempty_pages, samples, ["host"], "page_id")
        .select("host", "html", "sample")
        .mapInArrow(_extract_node_keys, "host string, story long, nodes array<long>")
        .select("host", "story", explode("nodes").alias("node"))
        .groupBy("host", "node")
        .agg(
            count("*").alias("pages"),
            (F.min("story") < F.max("story")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    is_total = col("node") == _ALL_PAGES_KEY
    host_totals = shared_nodes.filter(is_total).select(
        "host", col("pages").alias("host_pages")
    )
    page_fraction = col("pages") / col("host_pages")
    is_site_wide = (page_fraction >= SITE_WIDE_FRACTION) & (
        col("pages") >= MIN_SITE_WIDE_PAGES
    )
    templates = (
        lookup_join(shared_nodes.filter(~is_total), host_totals, ["host"], "node")
        .filter(page_fraction >= CONSTANT_FRACTION)
        .groupBy("host")
        .agg(
            collect_list("node").alias("constant"),
            collect_list(when(is_site_wide, col("node"))).alias("site_wide"),
        )
    )
    return samples.join(templates, "host", "left")


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        url_host("url").alias("host"),
        to_valid_utf8("html").alias("html"),
    )


class _PageAligner:
    """Parses pages and keys each text node by its slot and its text."""

    def __init__(self) -> None:
        self._samples: dict[str, Node] = {}
        self._sample_chars = 0

    def pages(self, batch: pa.RecordBatch) -> Iterator[tuple[Node, dict[Node, int]]]:
        for html, sample in zip(batch["html"], batch["sample"]):
            root = parse_html(html.as_py())
            yield root, dict(
                _iter_keyed_leaves(root, self._parsed(sample.as_py() or ""))
            )

    def _parsed(self, sample: str) -> Node:
        if sample not in self._samples:
            if self._sample_chars > _MAX_CACHED_SAMPLE_CHARS:
                self._samples, self._sample_chars = {}, 0
            self._samples[sample] = parse_html(sample)
            self._sample_chars += len(sample)
        return self._samples[sample]


def _iter_keyed_leaves(root: Node, sample: Node) -> Iterator[tuple[Node, int]]:
    """Yield each text leaf with a key hashed from its slot and its text.

    A slot is the path to the deepest matching sample node, followed by the unmatched nodes' labels.
    """
    matcher = TreeMatcher()
    stack = [(root, sample, 0)]
    while stack:
        node, sample_node, slot = stack.pop()
        matches = (
            dict(matcher.matched_children(node, sample_node)) if sample_node else {}
        )
        for index, child in enumerate(node.children):
            match = matches.get(index)
            child_slot = xxhash.xxh64_intdigest(
                child.label if match is None else str(match), slot
            )
            if child.tag == TEXT_TAG:
                yield child, xxhash.xxh64_intdigest(child.text, child_slot) >> 1
            else:
                stack.append(
                    (
                        child,
                        None if match is None else sample_node.children[match],
                        child_slot,
                    )
                )


def _extract_node_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's node keys and ``story``, a fingerprint shared by copies of its article."""
    aligner = _PageAligner()
    for batch in batches:
        fingerprints, nodes = [], []
        for root, keys in aligner.pages(batch):
            headings = [leaf.text for leaf in keys if leaf.parent.tag in HEADINGS]
            fingerprint_text = "\n".join(
                [root.text, *(headings or (leaf.text for leaf in keys))]
            )
            fingerprints.append(xxhash.xxh64_intdigest(fingerprint_text) >> 1)
            nodes.append([_ALL_PAGES_KEY, *set(keys.values())])
        columns = [
            batch["host"],
            pa.array(fingerprints, pa.int64()),
            pa.array(nodes, _KEY_LIST_TYPE),
        ]
        yield pa.record_batch(columns, ["host", "story", "nodes"])


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aligner = _PageAligner()
    for batch in batches:
        texts, template_blocks = [], []
        for row, (root, keys) in enumerate(aligner.pages(batch)):
            key_sets = (
                set(batch[name][row].as_py() or ())
                for name in ("constant", "site_wide")
            )
            constant, site_wide = (
                {n for n in keys if keys[n] in key_set} for key_set in key_sets
            )
            texts.append("\n".join(extract_article_blocks(root, constant, site_wide)))
            template_blocks.append(len(constant))
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("template_blocks", pa.array(template_blocks, pa.int64()))
        )
