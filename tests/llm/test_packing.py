"""Tests for tokenization and sequence packing, checked against the reference tokenizer and the sequence count lower bound."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from joulebook.llm.corpus import resolve_tokenizer_path
from joulebook.llm.linear_grouping import (
    pack_best_fit_decreasing,
    plan_layouts,
    round_up_in_groups,
)
from joulebook.llm.packing import TOKENIZER_FILE, pack, run_packing, sequences
from joulebook.llm.tokens import WordwiseTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples

REFERENCE_TOKENIZER = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))


def encode_text(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def assert_valid_packing(packed_df, rows, capacity=2048):
    """Validate the pieces and their offsets, and return the number of sequences above the lower bound."""
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode_text(text), "<u4")
        for piece, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, stop - capacity)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    actual = collect_tuples(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert Counter(row[2:] for row in actual) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, *_, length, _ in sorted(actual):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths) + sum(sequence_lengths.values()) // -capacity


def test_wordwise_encoding_matches_full_text_encoding():
    rng = Random(0)
    parts = [*" \n\t'.,$|×1aéßя漢😀\xa0\xad　\x00", "  ", "The", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    ids, offsets = WordwiseTokenizer(resolve_tokenizer_path(TOKENIZER_FILE)).encode(
        pa.array(texts)
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(text)[:-1] for text in texts
    ]


def test_rejects_tokenizer_incompatible_with_wordwise_encoding():
    with pytest.raises(ValueError):
        WordwiseTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_groups_have_equal_cardinality_and_round_up():
    groups = round_up_in_groups({90: 1, 80: 4, 70: 1, 60: 3}, 3)
    assert {size: list(group) for size, group in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        60: [(60, 3)],
    }


def test_planned_layouts_beat_best_fit_decreasing_on_its_worst_case():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sum(layout.sequences for layout in pack_best_fit_decreasing([], counts, 100))
        == 11 * 10**9
    )
    assert (
        sum(layout.sequences for layout in plan_layouts(counts, 100, 5, 0.2))
        == 9 * 10**9
    )


@trials(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6)),
    st.integers(1, 20),
    st.sampled_from([0.1, 0.3, 0.6]),
)
def test_plan_assigns_every_piece_exactly_once(counts, groups, large_share):
    assigned_counts = Counter()
    for count, contents in plan_layouts(counts, 60, groups, large_share):
        assert (
            count > 0
            and 0 < sum(length * repeats for length, repeats in contents) <= 60
        )
        for length, repeats in contents:
            assigned_counts[length] += count * repeats
    assert assigned_counts == Counter(counts)


def test_packing_round_trips_and_is_independent_of_partitioning(spark, as_if_large):
    rng = Random(2)
    rows = list(
        enumerate(
            [generate_text(rng, rng.randrange(40)) for _ in range(100)]
            + ["the same again"] * 60
        )
    )
    packed_df = pack(documents(spark, rows), capacity=64, keep_ids=True)
    assert assert_valid_packing(packed_df, rows, 64) <= 2
    ids_by_sequence = dict(collect_tuples(sequences(packed_df), "sequence_id", "ids"))
    ids_by_doc = defaultdict(list)
    placements = sorted(collect_tuples(packed_df.drop("ids")))
    for doc_id, _, _, length, _, sequence_id, offset in placements:
        ids_by_doc[doc_id] += ids_by_sequence[sequence_id][offset : offset + length]
    assert ids_by_doc == {doc_id: encode_text(text) for doc_id, text in rows}
    assert (
        sorted(collect_tuples(pack(documents(spark, rows).repartition(3), capacity=64)))
        == placements
    )


def test_packs_duplicate_documents_into_different_sequences(spark):
    rows = [(doc_id, "one two three") for doc_id in range(20) for _ in range(3)]
    assert len(
        set(
            collect_tuples(
                pack(documents(spark, rows), capacity=16), "doc_id", "sequence_id"
            )
        )
    ) == len(rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert (
        assert_valid_packing(pack(create_edge_case_documents(spark)), EDGE_CASE_ROWS)
        == 0
    )
    assert pack(documents(spark, [])).isEmpty()


def test_sample_corpus_packs_close_to_lower_bound(spark, sample_dir):
    assert (
        assert_valid_packing(
            run_packing(spark, sample_dir), read_corpus_texts(sample_dir)
        )
        <= 2
    )
