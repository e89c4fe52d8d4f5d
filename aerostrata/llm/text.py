"""Column expressions for text and URLs. Words are delimited by ``ASCII_WHITESPACE``."""

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    split,
    translate,
)

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8, which Python rejects, with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def replaced(text: Column, characters: str, replacement: str = "") -> Column:
    """Replace each of a small set of characters; several times faster than ``translate``."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(replacement)), characters, text
    )


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return array_remove(split(replaced(text, ASCII_WHITESPACE[1:], " "), " "), "")


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns the empty string if there is no ``://``.
    """
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, without query or fragment, or the empty string if there is no ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)
