"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Intermediate column names used by the operators, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "key _key spans fields added document row group order size n digit serial words count _salt "
    "place position weight copies settled fingerprint a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(n_words))
    return " ".join(words)


def make_corpus(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples, padding short ones with nulls."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def assert_clashing_columns_intact(df: DataFrame) -> None:
    actual = (
        df.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).distinct().collect()
    )
    assert [list(row) for row in actual] == [
        [f"own {name}" for name in INTERNAL_COLUMN_NAMES]
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, Unicode, very long texts and words, and duplicate ids and rows."""
    long_text = generate_text(1, 30_000)
    return [
        (1, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, "Straße İ É 日本語 🙂\x00 no break", "de", "books"),
        (5, "STRAßE İ É 日本語 🙂\x00 NO BREAK", "de", None),
        (6, "straße İ é 日本語 🙂\x00 no break", "de", None),
        (7, long_text, "en", "web"),
        (8, long_text, "en", "books"),
        (9, long_text + "!", "en", "web"),
        (10, "x" * 100_000, "en", "web"),
        (11, generate_text(2, 80), "en", "web"),
        (11, generate_text(2, 80), "en", "web"),
        (12, generate_text(2, 80), "en", "web"),
        (12, generate_text(3, 80), "en", "news"),
        (-5, generate_text(3, 70), "en", "news"),
        (None, generate_text(3, 80), "en", "news"),
        (None, generate_text(4, 60), "en", "news"),
        (None, generate_text(4, 60), "en", "news"),
        (None, None),
    ]
