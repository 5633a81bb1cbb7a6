"""Tests for the suffix array and line deduplication, checked against a naive suffix sort and brute-force search."""

from collections import defaultdict
from os.path import commonprefix
from random import Random

import pytest

from joulebook.llm.line_dedup import dedup_lines, drop_repeated_lines, run_line_dedup
from joulebook.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from joulebook.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_corpus_texts,
    documents,
    create_edge_case_documents,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples


def brute_force_line_dedup(texts, min_chars=0):
    seen_suffixes = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            run = max(
                (commonprefix([lines[start:], other]) for other in seen_suffixes[line]),
                key=len,
                default=[],
            )
            if (
                any(map(words_of, run))
                and sum(map(len, filter(words_of, run))) >= min_chars
            ):
                removed.update(range(start, start + len(run)))
            seen_suffixes[line].append(lines[start:])
        yield doc_id, (
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
            if removed
            else text
        ), len(removed)


@pytest.fixture
def elements(spark):
    """Return a DataFrame of sequences with many long, nested repeats, and their suffixes keyed by (doc_id, position)."""
    rng = Random(4)
    sequences = (
        [rng.choices([0, 0, 1], k=rng.randint(1, 15)) for _ in range(30)]
        + [[0] * 15]
        + [[1, 2]] * 40
    )
    suffixes = {
        (doc_id, pos): symbols[pos:]
        for doc_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    }
    schema = {
        "doc_id": "bigint",
        "position": "int",
        "name": "bigint",
        "remaining": "int",
        "sequence_length": "int",
    }
    rows = (
        (doc_id, pos, suffix[0], len(suffix), pos + len(suffix))
        for (doc_id, pos), suffix in suffixes.items()
    )
    return create_literal_table(spark, schema, rows), suffixes


def test_ranks_and_lcp_match_sorted_suffixes(elements, as_if_large):
    df, suffixes = elements
    sorted_keys = sorted(suffixes, key=lambda key: (suffixes[key], key))
    lcp = [
        0,
        *(
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(sorted_keys, sorted_keys[1:])
        ),
    ]
    actual = collect_tuples(
        build_suffix_array(df)[0], "rank", "doc_id", "position", "lcp"
    )
    assert_rows_equal(
        actual, [(rank, *key, lcp[rank]) for rank, key in enumerate(sorted_keys)]
    )


def test_finds_previous_matches_across_chunks(elements):
    df, suffixes = elements
    match_lengths = {
        key: max(
            (
                len(commonprefix([suffix, suffixes[other]]))
                for other in suffixes
                if other < key
            ),
            default=0,
        )
        for key, suffix in suffixes.items()
    }
    actual = collect_tuples(
        find_longest_previous_matches(df, chunk_suffixes=5),
        "doc_id",
        "position",
        "match",
    )
    assert_rows_equal(
        actual, [(*key, length) for key, length in match_lengths.items() if length]
    )


def test_overlapping_and_short_runs_match_brute_force(spark):
    rng = Random(5)
    lines = ["", "a", "bb", "cccc", "a long line"]
    texts = {
        doc_id: "\n".join(rng.choices([*lines, f"only {doc_id}"], k=rng.randrange(9)))
        for doc_id in range(80)
    }
    result_df = dedup_lines(documents(spark, texts.items()), min_chars=7)
    assert_rows_equal(
        collect_tuples(result_df, "doc_id", "text", "removed_lines"),
        brute_force_line_dedup(texts, 7),
    )
    result_df = dedup_lines(documents(spark, texts.items()))
    assert_rows_equal(
        collect_tuples(result_df, "doc_id", "text", "removed_lines"),
        brute_force_line_dedup(texts),
    )


def test_keeps_first_occurrence_of_short_footer_and_all_paragraph_breaks(spark):
    rows = [
        (
            doc_id,
            f"Title {doc_id}\n\nBody {doc_id}\n \r\nEnd {doc_id}\nAll rights reserved.\nPage {doc_id}",
        )
        for doc_id in range(30)
    ]
    expected = [
        (*rows[0], 0),
        *(
            (doc_id, text.replace("All rights reserved.\n", ""), 1)
            for doc_id, text in rows[1:]
        ),
    ]
    assert_rows_equal(
        collect_tuples(
            dedup_lines(documents(spark, rows)), "doc_id", "text", "removed_lines"
        ),
        expected,
    )


def test_drops_repeated_lines_unless_below_min_chars_and_drops_emptied_documents(spark):
    notice = "This notice is long enough to count as a run."
    rows = [
        (1, f"{notice}\nYes."),
        (2, f"New\n{notice}\nYes.\nEnd"),
        (3, "Yes."),
        (4, notice),
        (5, ""),
    ]
    actual = collect_tuples(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "text", "n_chars"
    )
    assert_rows_equal(actual, [(*rows[0], 50), (2, "New\nEnd", 7), (5, "", 0)])
    actual = collect_tuples(
        drop_repeated_lines(documents(spark, rows), min_chars=40),
        "doc_id",
        "text",
        "n_chars",
    )
    assert_rows_equal(
        actual, [(*rows[0], 50), (2, "New\nEnd", 7), (3, "Yes.", 4), (5, "", 0)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    result_df = dedup_lines(docs)
    assert result_df.columns == [*docs.columns, "removed_lines"]
    expected = [(*row, "own", "own") for row in brute_force_line_dedup(EDGE_CASE_TEXTS)]
    assert_rows_equal(
        collect_tuples(result_df, "doc_id", "text", "removed_lines", "cuts", "lines"),
        expected,
    )
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_dedup(dict(read_corpus_texts(sample_dir)))
    assert_rows_equal(
        collect_tuples(
            run_line_dedup(spark, sample_dir), "doc_id", "text", "removed_lines"
        ),
        expected,
    )
