"""Helpers for building small test tables. All text, pages and chats in the tests are synthetic."""

import os
import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row kept count size words value name key p origin draw copies ids length start host path"
    " shape sample chat message number place repeats fingerprint target singles _salt"
).split()
SYLLABLES = {
    "en": "th er on an ing ed wh sh ly ou ea tion".split(),
    "de": "sch ung keit ver ge ü ä ß pf tz ein lich".split(),
    "fr": "eau é è aux oi ç que ment elle eux ê ier".split(),
    "ru": "ст но ов ра ен ко ли пр ть ый ия ж".split(),
    "uk": "ї є ння ськ від що ці ґа ій ють ві зі".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate short sentences of pseudo-words from Zipf-distributed syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    lengths = (rng.randint(1, 3) for _ in range(num_words))
    words = ("".join(rng.choices(syllables, weights, k=length)) for length in lengths)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame from null-padded rows, adding columns to expose name collisions."""
    names = [column.split()[0] for column in schema.split(",")]
    padded = [(*row, *[None] * len(names)) for row in rows]
    columns = {name: [row[index] for row in padded] for index, name in enumerate(names)}
    columns |= {name: ["extra"] * len(rows) for name in CONFLICTING_COLUMNS}
    extra_schema = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(pa.table(columns), schema + extra_schema)


def shared_data_path(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
