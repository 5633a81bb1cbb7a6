"""Distributed suffix array construction and repeat detection over many integer sequences.

The input has one row per element: `doc_id` and `position` locate it, and `name` is its non-negative symbol. A
document contains one or more sequences of consecutive positions: `sequence_length` is the length of the element's
sequence, and `remaining` is the length of the suffix starting at the element. Other columns are passed through.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    lead,
    lit,
    struct,
    when,
)

from joulebook.llm.ordering import encode_keys_as_ids, add_global_row_number
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows

SUFFIXES_PER_CHUNK = 1024

_POSITION_KEYS = ["doc_id", "position"]


def find_longest_previous_matches(
    elements: DataFrame, chunk_suffixes: int = SUFFIXES_PER_CHUNK
) -> DataFrame:
    """Return the elements that start a repeat, with the length of the longest earlier occurrence as `match`.

    Suffixes with a common prefix form an interval of the suffix array, in which all but the earliest are repeats.
    Each chunk of the array resolves the intervals it fully contains. For intervals that reach a chunk boundary, only
    the earliest suffix moves on to the next round, whose chunks span `chunk_suffixes` times as many ranks.
    """
    suffixes, suffix_count = build_suffix_array(elements)
    suffixes = suffixes.selectExpr("*", "0 AS match", "true AS open")
    resolved_dfs = []
    chunk_width = 1
    while chunk_width < suffix_count:
        chunk_width *= chunk_suffixes
        chunks = suffixes.groupBy(expr(f"rank DIV {chunk_width}"))
        searched = checkpoint_rows(
            chunks.applyInArrow(_search_chunk, suffixes.schema.toNullable())
        )
        resolved_dfs.append(searched.filter("NOT open"))
        suffixes = searched.filter("open")
    return (
        union_all([*resolved_dfs, suffixes])
        .filter("match > 0")
        .drop("rank", "lcp", "open")
    )


def build_suffix_array(elements: DataFrame) -> tuple[DataFrame, int]:
    """Return the suffixes with their `rank` and `lcp`, and the total suffix count.

    `lcp` is the length of the longest common prefix with the preceding suffix. Equal suffixes are ordered by
    `doc_id` and `position`.
    """
    ranked, suffix_count = add_global_row_number(
        _add_prefix_ids(elements), ["names", *_POSITION_KEYS], "rank"
    )
    suffixes = ranked.drop("names").join(_compute_lcp(ranked), "rank", "left")
    return suffixes.fillna(0, ["lcp"]), suffix_count


def _add_prefix_ids(elements: DataFrame) -> DataFrame:
    """Add a `names` array of prefix ids to each suffix, using prefix doubling (Manber and Myers, 1993).

    `names[k]` identifies the first 2^k symbols, and the last entry covers the whole suffix. The arrays sort in
    suffix order. A sequence leaves the loop once it is fully covered, so short sequences are cheap.
    """
    active = elements.withColumn("names", array("name"))
    max_length = elements.agg(F.max("sequence_length")).first()[0] or 0
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    finished_dfs, prefix_length = [], 1
    while prefix_length < max_length:
        finished_dfs.append(active.filter(f"sequence_length <= {prefix_length}"))
        has_tail = col("remaining") > prefix_length
        pairs = (
            active.filter(f"sequence_length > {prefix_length}")
            .withColumn(
                "tail",
                when(has_tail, lead("name", prefix_length).over(doc_window)).otherwise(
                    -1
                ),
            )
            .withColumnRenamed("name", "head")
        )
        extended_ids = when(has_tail, array_append("names", col("name"))).otherwise(
            col("names")
        )
        active = encode_keys_as_ids(pairs, ["head", "tail"], _POSITION_KEYS).withColumn(
            "names", extended_ids
        )
        prefix_length *= 2
    return union_all([*finished_dfs, active]).drop("name", "sequence_length")


def _compute_lcp(ranked: DataFrame) -> DataFrame:
    """Compute the `lcp` for each `rank` whose suffix shares a prefix with the preceding one.

    The highest level at which two suffixes have the same prefix id gives the most significant bit of the LCP. Both
    suffixes skip that prefix and are compared again, so each LCP takes one lookup per set bit.
    """
    suffixes = ranked.select(
        "rank", struct(*_POSITION_KEYS, "remaining", "names").alias("suffix")
    )
    current = suffixes.selectExpr("rank", "suffix AS a")
    previous = suffixes.selectExpr("rank + 1 AS rank", "suffix AS b")
    pairs = (
        current.join(previous, "rank")
        .filter("a.names[0] = b.names[0]")
        .withColumn("lcp", lit(0))
    )
    equal_levels_expr = (
        "size(filter(a.names, (name, level) -> name = get(b.names, level)))"
    )
    skip_expr = f"if(a.names = b.names, a.remaining, shiftright(shiftleft(1, {equal_levels_expr}), 1)) AS skip"
    resolved_dfs = []
    while True:
        advanced = checkpoint_rows(
            pairs.selectExpr("*", skip_expr).selectExpr(
                "rank",
                "lcp + skip AS lcp",
                "skip > 1 AND skip < least(a.remaining, b.remaining) AS open",
                *(f"{side}.doc_id AS {side}_doc" for side in "ab"),
                *(f"{side}.position + skip AS {side}_at" for side in "ab"),
            )
        )
        resolved_dfs.append(advanced.filter("NOT open").select("rank", "lcp"))
        pairs = advanced.filter("open")
        if pairs.isEmpty():
            return union_all(resolved_dfs)
        for side in "ab":
            join_keys = [f"{side}_doc", f"{side}_at"]
            pairs = pairs.join(
                suffixes.select("suffix.doc_id", "suffix.position", "suffix").toDF(
                    *join_keys, side
                ),
                join_keys,
            )


def _search_chunk(chunk: pa.Table) -> pa.Table:
    """Update each suffix's `match` within the chunk, and flag as `open` those still needed for cross-chunk matches."""
    chunk = chunk.sort_by("rank")
    doc_id, position, remaining, lcp, match = (
        chunk[c].to_numpy() for c in (*_POSITION_KEYS, "remaining", "lcp", "match")
    )
    position_rank = np.lexsort([position, doc_id]).argsort()
    next_lcp = np.append(lcp[1:], remaining[-1])
    local_match = np.maximum(
        _compute_lcp_with_earlier_suffix(position_rank, lcp),
        _compute_lcp_with_earlier_suffix(position_rank[::-1], next_lcp[::-1])[::-1],
    )
    boundary_lcp = np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    # Always keep the last suffix open, because the next chunk's first `lcp` is relative to it.
    is_open = np.append(boundary_lcp[:-1] > local_match[:-1], True)
    merged_lcp = lcp.copy()
    merged_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    updated_columns = {
        "lcp": merged_lcp,
        "match": np.maximum(match, local_match),
        "open": is_open,
    }
    return pa.table(dict(zip(chunk.column_names, chunk.columns)) | updated_columns)


def _compute_lcp_with_earlier_suffix(
    position_rank: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest suffix to its left that starts earlier, using pointer jumping."""
    neighbour = np.arange(len(position_rank)) - 1
    min_lcp = lcp.copy()
    pending = np.arange(len(position_rank))
    while len(
        pending := pending[
            (neighbour[pending] >= 0)
            & (position_rank[neighbour[pending]] > position_rank[pending])
        ]
    ):
        min_lcp[pending] = np.minimum(min_lcp[pending], min_lcp[neighbour[pending]])
        neighbour[pending] = np.where(
            min_lcp[pending] > 0, neighbour[neighbour[pending]], -1
        )
    return np.where(neighbour >= 0, min_lcp, 0)
