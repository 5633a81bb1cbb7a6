"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and each distinct block is assigned an integer ID (the `name` column) by
sorting. Adjacent ID pairs are then encoded the same way, halving each document until a single ID remains. IDs are
assigned by comparing content, so different texts never collide. Each block is shuffled at most once; every later
level shuffles only a few integers per block, and half as many rows as the previous level.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, xxhash64

from joulebook.functions.expressions import exprs
from joulebook.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    ranges,
    iter_text_slices,
)
from joulebook.llm.corpus import (
    WHITESPACE_PATTERN,
    deduplicate_by_id,
    read_corpus,
    exclude_doc_ids,
)
from joulebook.llm.ordering import encode_content_as_ids, encode_keys_as_ids
from joulebook.operators.joins import find_hot_keys, salted_join
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows

BLOCK_BYTES = 1024
_WHITESPACE_BYTES = b" \t\n\v\f\r"

EXACT_DUPLICATES_SQL = rf"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars, regexp_replace(coalesce(text, ''), '{WHITESPACE_PATTERN}', '', 'g') AS t
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY t ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size, doc_id = keep_id AS kept, sha256(t) AS text_sha256
FROM normalised
"""


def compute_content_keys(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute a (`level`, `name`) content key for each document.

    Two keys are equal if and only if the texts are equal ignoring whitespace. `chars` is the length of the
    original text. Keys are not comparable across calls.
    """
    texts = deduplicate_by_id(
        docs.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS string)")
    )
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, block_bytes),
        "doc_id bigint, chars int, level int, position int, block binary",
    )
    row_keys = ["doc_id", "position"]
    # The hash only selects candidates for comparison. Two blocks share an ID only if their bytes are equal.
    block_ids = encode_content_as_ids(
        blocks.withColumn("route", xxhash64("block")), "block", "route", row_keys
    )
    keys_by_level = [block_ids.filter("level = 0")]
    for level in range(1, (block_ids.agg(F.max("level")).first()[0] or 0) + 1):
        block_ids = encode_keys_as_ids(
            _pair_adjacent_ids(block_ids.filter(f"level >= {level}")),
            ["left", "right"],
            row_keys,
        )
        keys_by_level.append(block_ids.filter(f"level = {level}"))
    return union_all(keys_by_level).drop("position")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each `doc_id` with its canonical document (`keep_id`), its `group_size` and a `kept` flag.

    Texts are compared ignoring whitespace. The longest original text in each group is kept, with ties broken by
    smallest ID. Null, empty and blank texts form one group. Very long texts only require more levels. Rows with
    a null ID are dropped, and duplicate IDs count once (see `deduplicate_by_id`). Other columns are ignored, and
    empty input produces an empty result.
    """
    group_keys = ["level", "name"]
    content_keys = checkpoint_rows(compute_content_keys(docs, block_bytes))
    aggregations = exprs(
        "min_by(doc_id, struct(-chars, doc_id)) AS keep_id", "count(*) AS group_size"
    )
    groups = checkpoint_rows(content_keys.groupBy(*group_keys).agg(*aggregations))
    joined = salted_join(
        groups,
        content_keys,
        group_keys,
        ["doc_id"],
        hot=find_hot_keys(groups, group_keys, "group_size"),
    )
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, preserving all columns."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, block_bytes).filter("NOT kept"),
    )


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(None, _WHITESPACE_BYTES)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _compute_digests(texts: pa.Array) -> dict[str, pa.Array]:
    return {
        "sha256": pa.array(
            [sha256(text).hexdigest() for text in _remove_whitespace(texts)],
            pa.string(),
        )
    }


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove whitespace and split each text into blocks, tagged with the `level` at which they reduce to one ID."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            stripped = _remove_whitespace(texts)
            text_offsets = sizes_to_offsets(np.fromiter(map(len, stripped), np.int64))
            block_counts = np.maximum(1, -(-np.diff(text_offsets) // block_bytes))
            text_idx = np.repeat(np.arange(len(texts)), block_counts)
            position = ranges(np.zeros_like(block_counts), block_counts)
            block_offsets = np.append(
                text_offsets[text_idx] + position * block_bytes, text_offsets[-1]
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(block_offsets),
                pa.py_buffer(b"".join(stripped)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_idx),
                    "chars": pc.utf8_length(texts).cast(pa.int32()).take(text_idx),
                    "level": np.ceil(np.log2(block_counts)).astype(np.int32)[text_idx],
                    "position": position.astype(np.int32),
                    "block": pa.Array.from_buffers(pa.binary(), len(text_idx), buffers),
                }
            )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs within each document, padding an unpaired trailing ID with the sentinel -1."""
    return (
        block_ids.groupBy(
            "doc_id", "chars", "level", shiftright("position", 1).alias("pair")
        )
        .agg(
            *exprs(
                "max(if(position % 2 = 0, name, -1)) AS left",
                "max(if(position % 2 = 1, name, -1)) AS right",
            )
        )
        .withColumnRenamed("pair", "position")
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and the SHA-256 digest of its text with whitespace removed."""
    docs = read_corpus(spark, data_dir)
    digest = apply_text_udf(_compute_digests, "sha256 string")["sha256"]
    digests = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", digest.alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")
