"""Parse quoted text in email and chat messages, marked by ``>`` at the start of a line."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash

PASSAGES_SCHEMA = "array<struct<level int, hash long, weight int>>"
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "weight": pa.int32()}
)
_QUOTE_PREFIX_PATTERN = re.compile(r" {0,3}(?:>[ \t]*)+")
_ATTRIBUTION_PATTERN = re.compile(r"(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_PASSAGE_END_PATTERN = re.compile(r"[.!?]\s|[。！？]|\n[ \t\r]*\n")
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")


def passages(texts: pa.Array) -> pa.Array:
    """Return each text's distinct sentences as quote ``level`` (0 if unquoted), ``hash`` and ``weight``.

    Sentences are case-folded and stripped of non-alphanumeric characters, so a quote still matches
    after being rewrapped or trimmed to a subset of its sentences.
    """
    return pa.array(
        [sorted(set(_iter_passages(text.as_py()))) for text in texts],
        pa.list_(_PASSAGE_TYPE),
    )


def own_texts(texts: pa.Array) -> pa.Array:
    """Strip quotes and their attribution lines from each text. Texts without quotes are unchanged."""
    return pa.array([_strip_quoted_lines(text.as_py()) for text in texts], pa.string())


def _split_by_quote_level(text: str) -> list[tuple[int, str]]:
    """Group consecutive lines into blocks by quote level, dropping attribution lines."""
    if ">" not in text:
        return [(0, text)]
    blocks = [
        (level, "\n".join(line for _, line in lines))
        for level, lines in groupby(_iter_lines_with_quote_level(text), itemgetter(0))
    ]
    for i, (level, block) in enumerate(blocks[:-1]):
        body, _, last_line = block.rstrip().rpartition("\n")
        if blocks[i + 1][0] > level and _ATTRIBUTION_PATTERN.search(last_line):
            blocks[i] = (level, body)
    return blocks


def _iter_lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    in_code_block = False
    for line in text.split("\n"):
        if not in_code_block and (prefix_match := _QUOTE_PREFIX_PATTERN.match(line)):
            yield prefix_match[0].count(">"), line[prefix_match.end() :]
        else:
            in_code_block ^= line.count("```") % 2 == 1
            yield 0, line


def _iter_passages(text: str) -> Iterator[tuple[int, int, int]]:
    for level, block in _split_by_quote_level(text):
        for sentence in _PASSAGE_END_PATTERN.split(block.casefold()):
            if normalised := _NON_ALPHANUMERIC_PATTERN.sub("", sentence):
                yield level, xxhash.xxh64_intdigest(normalised) >> 1, len(normalised)


def _strip_quoted_lines(text: str) -> str:
    blocks = _split_by_quote_level(text)
    if not any(level for level, _ in blocks):
        return text
    return "\n".join(
        block.strip("\r\n") for level, block in blocks if not level and block.strip()
    )
