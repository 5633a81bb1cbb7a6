"""End-to-end tests of the five pipeline stages on a synthetic corpus, edge-case rows and empty input."""

from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from joulebook.llm.corpus import read_corpus, resolve_tokenizer_path
from joulebook.llm.packing import TOKENIZER_FILE
from joulebook.sources.scratch import write_and_read_back
from joulebook.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import collect_tuples

PASSAGE = generate_text(Random(0), 60)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus where documents 0-29 end in a made-up insult, 30-99 are clean and 100-103 contain duplicate text."""
    rng = Random(12)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(rng, 50) + " grumpwizzle" * 2 * (doc_id < 30)
        for doc_id in range(100)
    ]
    texts += [
        texts[40],
        texts[41].upper(),
        f"{PASSAGE}\n{generate_text(rng, 50)}",
        f"{generate_text(rng, 50)}\n{PASSAGE}",
    ]
    rows = (
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    )
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = ((doc_id, int(doc_id < 30)) for doc_id in range(5, 90))
    create_literal_table(
        spark, {"doc_id": "bigint", "toxic": "int"}, labels
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def run_pipeline_stages(spark, docs, corpus_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(
            write_and_read_back(
                stage(spark, results[-1] if results else docs, corpus_dir),
                f"{output_dir}/{name}",
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, planted, tmp_path):
    *cleaning_dfs, mixed_df, packed_df = run_pipeline_stages(
        spark, read_corpus(spark, planted), planted, tmp_path
    )
    non_toxic, line_deduped, doc_deduped = (
        dict(collect_tuples(df, "doc_id", "text")) for df in cleaning_dfs
    )
    assert set(non_toxic) == set(range(30, 104))
    assert line_deduped == {
        doc_id: text.removesuffix(f"\n{PASSAGE}")
        for doc_id, text in non_toxic.items()
        if doc_id != 100
    }
    assert doc_deduped == {
        doc_id: text for doc_id, text in line_deduped.items() if doc_id != 101
    }
    word_counts = Counter(
        source
        for text, source in collect_tuples(mixed_df, "text", "source")
        for _ in words_of(text)
    )
    assert [
        8 * word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([5, 2, 1], rel=0.01)
    assert sorted(collect_tuples(packed_df, "doc_id")) == sorted(
        collect_tuples(mixed_df, "doc_id")
    )
    assert sorted(
        collect_tuples(corpus_pipeline.run_pipeline(spark, planted))
    ) == sorted(collect_tuples(packed_df))


def test_written_sequences_exclude_toxic_documents(spark, planted, tmp_path):
    corpus_pipeline.write_sequences(spark, planted, str(tmp_path / "sequences"))
    sequences = [
        ids
        for (ids,) in collect_tuples(
            spark.read.parquet(str(tmp_path / "sequences")), "ids"
        )
    ]
    text = "".join(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)).decode_batch(
            sequences
        )
    )
    assert (
        max(map(len, sequences)) <= 2048
        and PASSAGE in text
        and "grumpwizzle" not in text
    )


def test_all_stages_handle_edge_case_rows(spark, planted, tmp_path):
    results = run_pipeline_stages(
        spark, create_edge_case_documents(spark), planted, tmp_path
    )
    non_toxic, line_deduped, doc_deduped, mixed, packed = (
        Counter(row[0] for row in collect_tuples(df, "doc_id")) for df in results
    )
    assert non_toxic == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ) and line_deduped == Counter(list(EDGE_CASE_TEXTS))
    assert (
        line_deduped - doc_deduped == Counter([2, 3])
        and 1 not in mixed
        and mixed[4] == 1
    )
    assert set(packed) == set(mixed) and packed[4] > 1


def test_empty_input_produces_empty_output(spark, planted, tmp_path):
    assert run_pipeline_stages(spark, documents(spark, []), planted, tmp_path)[
        -1
    ].isEmpty()
