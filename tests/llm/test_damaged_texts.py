"""Tests that operators treat invalid UTF-8 bytes as Unicode replacement characters."""

import pytest

from joulebook.llm.language_id import train_language_identifier
from joulebook.llm.lm_scoring import train_language_model
from joulebook.llm.packing import pack
from joulebook.llm.simhash import fingerprints
from joulebook.llm.toxicity import train_toxicity
from tests.support import assert_rows_equal, collect_tuples

OPERATORS = {
    "packing": pack,
    "fingerprints": fingerprints,
    "language": lambda docs: train_language_identifier(docs, iterations=1).identify(
        docs
    ),
    "likelihood": lambda docs: train_language_model(docs, iterations=1).score(docs),
    "toxicity": lambda docs: train_toxicity(docs, docs).score(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_invalid_utf8(spark, name):
    # The first text is intentionally invalid UTF-8.
    invalid_df, sanitized_df = (
        spark.range(1).selectExpr(
            "id AS doc_id",
            f"string(x'{hex_bytes}') AS text",
            "'en' AS lang",
            "1 AS toxic",
        )
        for hex_bytes in ("6162ff2063c3", "6162efbfbd2063efbfbd")
    )
    assert_rows_equal(
        OPERATORS[name](invalid_df).drop("text"),
        collect_tuples(OPERATORS[name](sanitized_df).drop("text")),
    )
