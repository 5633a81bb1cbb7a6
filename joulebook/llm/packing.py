"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit.

Executors tokenize the documents and split them into pieces. The planner only needs a histogram of piece lengths,
with one row per length (see `linear_grouping`). The pieces of each length are then numbered and assigned to slots
in the plan by that number. This packs the whole corpus as a single problem without shuffling text or tokens to plan it.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct

from joulebook.llm.batches import (
    LARGE_SLICE_BYTES,
    sizes_to_offsets,
    ranges,
    iter_text_slices,
    sanitize_utf8_text,
)
from joulebook.llm.corpus import read_corpus, resolve_tokenizer_path
from joulebook.llm.linear_grouping import PackingLayout, plan_layouts
from joulebook.llm.ordering import add_shuffled_offset
from joulebook.llm.tokens import WordwiseTokenizer
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import create_literal_table

TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "first_offset",
    "sequences",
)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    groups: int = 256,
    large_share: float = 1 / 3,
    keep_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and its `offset` in that sequence.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are split,
    and every piece but the first is full length. Each row has the `piece` index, its `start` in the document, its
    `length`, the checksum `ids_crc32` of its little-endian token ids and, with `keep_ids`, the `ids` themselves.

    Every row is packed, including rows with a null id. Duplicates are kept because a mix repeats documents on
    purpose. A null or empty text yields only the end token. Pieces of equal length are assigned to slots in a fixed
    pseudo-random order, so results are deterministic. Other columns are ignored, and empty input yields no pieces.
    """
    if capacity < 1 or groups < 1 or not 0 < large_share < 1:
        raise ValueError(
            "capacity and groups must be positive, and large_share between 0 and 1"
        )
    tokenizer = WordwiseTokenizer(
        tokenizer_path or resolve_tokenizer_path(TOKENIZER_FILE)
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_utf8_text())
    chunk_batches = partial(_tokenize_and_chunk, tokenizer, capacity, end_id, keep_ids)
    pieces = checkpoint_rows(
        texts.mapInArrow(
            chunk_batches, _PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
        )
    )

    layouts = plan_layouts(
        dict(pieces.groupBy("length").count().collect()), capacity, groups, large_share
    )
    slots = create_literal_table(
        docs.sparkSession,
        dict.fromkeys(_SLOT_COLUMNS, "bigint"),
        _iter_slot_ranges(layouts),
    )
    return (
        add_shuffled_offset(
            pieces, "length", "1", ["doc_id", "piece", "start", "ids_crc32"], "number"
        )
        .join(broadcast(slots), "length")
        .filter("number >= first_number AND number < end_number")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (number - first_number) % sequences AS sequence_id",
            "first_offset + (number - first_number) DIV sequences * length AS offset",
        )
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Assemble one training row per `sequence_id`, with its token `ids` and the start `offsets` of its pieces.

    `pieces` is the output of `pack` with `keep_ids=True`. Sequences are not padded.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return grouped.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
    )


def _tokenize_and_chunk(
    tokenizer: WordwiseTokenizer,
    capacity: int,
    end_id: int,
    keep_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], LARGE_SLICE_BYTES):
            ids, doc_offsets = tokenizer.encode(texts)
            ids, doc_lengths = (
                np.insert(ids, doc_offsets[1:], end_id),
                np.diff(doc_offsets) + 1,
            )
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            piece_ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            piece_offsets = sizes_to_offsets(piece_lengths)
            columns = {
                "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(piece_offsets.tolist())
                ],
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)


def _iter_slot_ranges(layouts: list[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers assigned to each entry of each layout, as rows matching `_SLOT_COLUMNS`.

    Duplicate pieces have consecutive numbers, so each range is distributed round-robin across its sequences to
    keep duplicates apart.
    """
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for num_sequences, contents in layouts:
        offset = 0
        for length, repeats in contents:
            yield length, assigned[length], assigned[
                length
            ] + num_sequences * repeats, first_sequence, offset, num_sequences
            assigned[length] += num_sequences * repeats
            offset += length * repeats
        first_sequence += num_sequences


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read_corpus(spark, data_dir))
