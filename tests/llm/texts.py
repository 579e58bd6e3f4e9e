"""Builders for documents. All texts are made up for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc",
    "row",
    "node",
    "copies",
    "first",
    "kept",
    "removed",
    "rank",
    "ids",
    "_salt",
    "a.b",
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]


def words(count: int, seed: object) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(word_count: int, seed: object, per_line: int = 12) -> str:
    """Generate a text of ``word_count`` words with one sentence per line."""
    tokens = words(word_count, seed)
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, word_count, per_line)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, repetitive, non-ASCII and very long texts."""
    return [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n\n",
        "one",
        "ONE",
        "two words\x1c here \x00",
        "Ünïcode \U0001f695 " * 40,
        "a" * 700,
        "tick tock\r\n" * 90,
        make_prose(30_000, "long"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns to expose name collisions."""
    df = make_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return df.withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    ).repartition(3)
