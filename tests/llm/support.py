"""Helpers for building small test corpora. All texts, URLs and labels in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.runtime import literal_table

# Output and intermediate column names used by the operators, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "count Score variant hash row run rate size weight copy shuffle_key spans removed n_words "
    "n_tokens anchors fingerprint node root toxic draw host path rule verdict trust vector cell "
    "rank terms length item_ids n_hit n_best pair documents carried a.b `quoted`"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É İ ß 漢字 🙂",
    "a\xa0b\x1cc\x85d",
    "x" * 70_000,
]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words deterministically from a seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def extract_terms(text: str | list[str] | None) -> list[str]:
    text = " ".join(text) if isinstance(text, list) else text or ""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def make_benchmark(spark, rows) -> DataFrame:
    """Build a DataFrame like ``make_corpus``, with the ID column named ``item_id``."""
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def make_corpus(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, where the text may be a list of words."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` with the literal value 'extra'."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_preserves_extra_columns(rows: list, *replaced: str) -> None:
    """Assert that column names are unique and conflicting columns are intact unless ``replaced``."""
    column_names = [name.lower() for name in rows[0].__fields__]
    assert len(set(column_names)) == len(column_names)
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert {row[name] for row in rows for name in preserved_columns} == {"extra"}
