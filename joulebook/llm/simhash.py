"""Near-duplicate detection using SimHash (Charikar, 2002), `pigeonring` search and connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad
from xxhash import xxh64_intdigest

from joulebook.functions.expressions import exprs
from joulebook.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    ranges,
    get_string_buffers,
    split_words,
)
from joulebook.llm.corpus import deduplicate_by_id, read_corpus, exclude_doc_ids
from joulebook.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from joulebook.operators.components import connected_components
from joulebook.operators.joins import find_hot_keys, salted_join
from joulebook.sources.scratch import checkpoint_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`, the bitwise strict majority of its shingle hashes.

    Shingles are word n-grams with ASCII letters lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a null or blank text has fingerprint zero.
    """
    udf_result = apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )
    return docs.select(
        col("doc_id").cast("bigint"), udf_result["fingerprint"].alias("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. The search is exact, and
    each distinct fingerprint is searched only once. Null and blank texts are matched like any others, and long
    texts are not truncated. Rows with a null id are dropped and ids are deduplicated (see `deduplicate_by_id`).
    Other columns are ignored, and empty input yields an empty result.
    """
    doc_fingerprints = checkpoint_rows(
        fingerprints(deduplicate_by_id(docs.select("doc_id", "text")), shingle_words)
    )
    nodes = checkpoint_rows(
        doc_fingerprints.groupBy("fingerprint").agg(
            *exprs("min(doc_id) AS node", "count(*) AS count")
        )
    )
    roots = connected_components(find_spanning_edges(nodes, max_distance, bucket_limit))
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    members = salted_join(
        components,
        doc_fingerprints,
        ["fingerprint"],
        ["doc_id"],
        hot=find_hot_keys(nodes, ["fingerprint"]),
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `find_near_duplicates`, with all its columns."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_doc_ids(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_doc_idx = split_words(pc.ascii_lower(texts))
    data, word_starts = get_string_buffers(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    joined_bytes = data.tobytes()
    n_words = np.bincount(word_doc_idx, minlength=len(texts))
    shingle_width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_width + 1, 0)
    first_word = ranges(sizes_to_offsets(n_words)[:-1], n_shingles)
    shingle_doc_idx = np.repeat(np.arange(len(texts)), n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(first_word), _SHINGLE_BATCH_SIZE):
        word_idx = first_word[offset : offset + _SHINGLE_BATCH_SIZE]
        doc_idx = shingle_doc_idx[offset : offset + _SHINGLE_BATCH_SIZE]
        spans = zip(
            word_starts[word_idx].tolist(),
            (word_starts[word_idx + shingle_width[doc_idx]] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(joined_bytes[start:stop], HASH_SEED)
                for start, stop in spans
            ],
            "<u8",
        )
        # Building a histogram of byte values per text is eight times less work than counting individual bits.
        batch_counts = bit_counts[doc_idx[0] : doc_idx[-1] + 1]
        bin_offsets = (doc_idx - doc_idx[0]) * 256
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            batch_counts[:, byte_idx] += (
                np.bincount(
                    bin_offsets + byte_values, None, len(batch_counts) * 256
                ).reshape(-1, 256)
                @ _BYTE_TO_BITS
            )
    bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate cluster id."""
    clusters = find_near_duplicates(read_corpus(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
