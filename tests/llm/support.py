"""Helpers for building small test corpora. All texts, insults, addresses and numbers in this directory are synthetic."""

import re
import zlib
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from joulebook.sources.tables import create_literal_table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = ["ba", "ko", "mi", "ra", "tu", "ne", "lo", "shi", "ven", "dar"]
# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "score",
    "name",
    "count",
    "size",
    "lines",
    "cuts",
    "kept_words",
    "position",
    "_salt",
    "odd.name",
]


def generate_text(rng: Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(Random(seed), 30) for seed in range(2000))
# Covers null, blank and very long texts, a duplicate row, an ID with two different texts, and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "a row that came twice"),
    (5, "a row that came twice"),
    (6, "first version"),
    (6, "second version"),
    (None, "no id at all"),
    (-(2**63), "Grüße 漢字 😀"),
]
# The same rows deduplicated by non-null ID, for operators that require one row per ID.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` tuples, optionally followed by `lang` and `source`."""
    padded_rows = (
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    )
    return create_literal_table(spark, DOCUMENT_SCHEMA, padded_rows)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_ROWS` as documents with null `lang` and `source`, and all `CLASHING_COLUMNS` set to "own"."""
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def read_corpus_texts(folder: str) -> list[tuple[int, str | None]]:
    return query_corpus(folder, "SELECT doc_id, text FROM documents")


def query_corpus(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a corpus directory and return all rows."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "embeddings", "labels"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql).fetchall()
