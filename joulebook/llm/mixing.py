"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of shards, each with the same number of fixed-size word blocks. A source bids for its k-th
block with the quotient target / (2k + 1), and slots are allocated in descending bid order. Every prefix of that
order is itself an apportionment, so each shard gets integer quotas close to the targets and rounding error does
not accumulate. A source's last block is truncated at its target, and any remainder not covered by its quotas is
appended after all quotas. Every source therefore meets its target to within one word, regardless of block size.

A source's blocks are drawn from a seeded shuffle of its documents, which repeats when exhausted. Quotas consume
blocks in that order, so no document is repeated until all others have been used, and at most one document per
source is truncated. Only a few aggregates are collected to the driver, regardless of the number of sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
)

from joulebook.functions.expressions import exprs, number
from joulebook.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_id,
    read_corpus,
    make_unique_column_name,
)
from joulebook.llm.ordering import (
    random_sort_key,
    add_shuffled_offset,
    add_global_row_number,
)
from joulebook.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from joulebook.sources.scratch import checkpoint_rows

WEIGHT_CYCLE = (5, 2, 1)

# Non-null join key that preserves the sort order of source, with nulls last.
_SOURCE_KEY_EXPR = "coalesce(concat('+', source), '-') AS source_key"
_SOURCE_FROM_KEY_EXPR = "substring(nullif(source_key, '-'), 2) AS source"
_BIDS_PER_ROW = 256
_BYTES_PER_SPAN = 96

DOCUMENT_SIZES_SQL = rf"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the documents in `docs`.

    `sizes` holds each `doc_id` with its `size` in words and its source's `source_size` and `target`. `quotas` holds
    the number of `blocks` per `shard` and `source`. `spans` describes the contents of each `shard`: `n_words` words,
    beginning at `first_word`, from one `copy` of a `doc_id`, where `start` is that copy's word offset in the output
    of its `source`. The spans also include the remainders appended after the quotas.
    """

    docs: DataFrame
    sizes: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int
    seed: int

    def usage(self) -> DataFrame:
        """Return `sizes` with the number of words `taken` from each document, including repeats."""
        words_taken = self.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.sizes.join(words_taken, "doc_id", "left").fillna(0, ["taken"])

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the input's columns and ids. Partial copies have truncated text.

        Each source is consumed in seeded order up to its last span, so that span determines every document's copy
        count. This avoids shuffling the text unless there are too many sources to broadcast.
        """
        temp_col = make_unique_column_name(self.docs, "kept_words")
        last_span = F.max(
            struct(
                "start", expr("first_word + n_words AS words"), "size", "copy", "doc_id"
            )
        )
        cutoffs = checkpoint_rows(
            self.spans.groupBy("source")
            .agg(last_span.alias("span"))
            .select("source", "span.*")
        )
        num_sources, max_name_bytes = cutoffs.selectExpr(
            "count(*)", "coalesce(max(octet_length(source)), 0)"
        ).first()
        cutoffs = broadcast_if_small(
            cutoffs.select(struct("*").alias(temp_col)),
            num_sources,
            max_name_bytes + _BYTES_PER_SPAN,
        )

        cutoff, doc_id = col(temp_col), col("doc_id")
        in_last_pass = random_sort_key(self.seed, doc_id) <= random_sort_key(
            self.seed, cutoff["doc_id"]
        )
        is_truncated = (doc_id == cutoff["doc_id"]) & (cutoff["words"] < cutoff["size"])
        full_copies = array_repeat(
            lit(None).cast("bigint"),
            cutoff["copy"] + (in_last_pass & ~is_truncated).cast("int"),
        )
        sampled = (
            self.docs.filter(col("text").rlike(WORD_PATTERN))
            .join(cutoffs, col("source").cast("string").eqNullSafe(cutoff["source"]))
            .withColumn(
                temp_col,
                explode(
                    when(
                        is_truncated, array_append(full_copies, cutoff["words"])
                    ).otherwise(full_copies)
                ),
            )
        )
        is_full_copy = isnull(temp_col)
        words = regexp_extract_all(
            "text", lit(rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}"), 0
        )
        truncated_text = array_join(F.slice(words, 1, col(temp_col).cast("int")), "")
        sampled = sampled.withColumn(
            "text", when(is_full_copy, col("text")).otherwise(truncated_text)
        )
        if "n_chars" in sampled.columns:
            length = F.length("text").cast(sampled.schema["n_chars"].dataType)
            sampled = sampled.withColumn(
                "n_chars", when(is_full_copy, col("n_chars")).otherwise(length)
            )
        return sampled.drop(temp_col)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = docs.selectExpr("source", _SOURCE_KEY_EXPR).distinct()
    numbered, _ = add_global_row_number(sources, ["source_key"], "place")
    return numbered.selectExpr(
        "source",
        f"array({', '.join(map(number, cycle))})[int(place % {len(cycle)})] AS weight",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    shard_words: int = 2**25,
    blocks_per_shard: int = 2**14,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus size, sampling each `source` in proportion to its `weight`.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight.
    Null is treated as a regular source, and sources without a positive weight are excluded. Null or blank texts
    have size 0 and are never sampled; long texts span multiple blocks. Tied bids go to the first source in code
    point order, so results are deterministic. Rows with a null id are dropped and ids are deduplicated (see
    `deduplicate_by_id`). Other columns are only passed through to `MixPlan.documents`. Empty input yields an
    empty mix.
    """
    if total_share < 0 or min(max_repeats, shard_words, blocks_per_shard) < 1:
        raise ValueError(
            "total_share must not be negative, and repeats and sizes must be at least 1"
        )
    docs = deduplicate_by_id(docs)
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = checkpoint_rows(docs.select("doc_id", expr(_SOURCE_KEY_EXPR), size))
    sources = _compute_source_totals(doc_sizes, weights, max_repeats)
    words_per_weight, total_words = _solve_water_filling(sources, total_share)
    sources = sources.withColumn(
        "target", least(col("weight") * words_per_weight, col("most").cast("double"))
    )

    num_shards = max(1, math.ceil(total_words / shard_words))
    block_words = max(1, math.ceil(total_words / (num_shards * blocks_per_shard)))
    blocks = _apportion_blocks(sources, total_words, block_words).withColumn(
        "shard", expr(f"place DIV {blocks_per_shard}")
    )
    quotas = (
        blocks.filter("won")
        .groupBy("shard", "source_key")
        .agg(count("*").alias("blocks"))
    )

    shuffled = add_shuffled_offset(
        doc_sizes, "source_key", "size", ["doc_id"], "offset", seed
    )
    hot_keys = find_hot_keys(sources, ["source_key"])
    doc_offsets = checkpoint_rows(
        salted_join(sources, shuffled, ["source_key"], ["doc_id"], hot=hot_keys)
    )
    return MixPlan(
        docs,
        doc_offsets.select("doc_id", "size", "source_size", "target"),
        quotas.selectExpr("shard", _SOURCE_FROM_KEY_EXPR, "blocks"),
        _compute_document_spans(doc_offsets, blocks, block_words, max_repeats),
        block_words,
        seed,
    )


def _compute_source_totals(
    doc_sizes: DataFrame, weights: DataFrame, max_repeats: int
) -> DataFrame:
    """Compute each source's document `count`, `source_size`, `weight` and word cap (`most`)."""
    totals = doc_sizes.groupBy("source_key").agg(
        *exprs("count(*) AS count", "sum(size) AS source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(expr(_SOURCE_KEY_EXPR))
        .agg(expr("double(sum(weight)) AS weight"))
    )
    sources = totals.join(source_weights, "source_key", "left").fillna(0, ["weight"])
    return checkpoint_rows(
        sources.withColumn(
            "most", expr(f"if(weight > 0, source_size * {max_repeats}, 0)")
        )
    )


def _solve_water_filling(sources: DataFrame, total_share: float) -> tuple[float, float]:
    """Return the words per unit of weight at which the capped targets sum to the mix size, and that size in words."""
    corpus_words, max_words = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(most), 0)"
    ).first()
    total_words = min(total_share * corpus_words, max_words)
    words_per_weight = 0.0
    while True:
        is_capped = f"most <= weight * {number(words_per_weight)}"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, most, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        if (
            not uncapped_weight
            or (total_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight, total_words
        words_per_weight = (total_words - capped_words) / uncapped_weight


def _apportion_blocks(
    sources: DataFrame, total_words: float, block_words: int
) -> DataFrame:
    """Assign each source's `block` a position in the mix (`place`) and an end word offset in its source (`stop`).

    Winning bids (`won`) come first. The rest are remainders, which end at the last whole word of the target.
    """
    num_slots = round(total_words / block_words)
    # Round first so that floating-point error cannot shift an integer target by one word.
    rounded_up, rounded_down = (
        f"{rounding}(round(target, 6))" for rounding in ("ceil", "floor")
    )
    bids = (
        sources.selectExpr("*", f"ceil({rounded_up} / {block_words}) AS bids")
        .filter("bids > 0")
        .selectExpr(
            "source_key",
            "target",
            "bids",
            f"explode(sequence(0, bids - 1, {_BIDS_PER_ROW})) AS first",
        )
        .repartition("source_key", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_BIDS_PER_ROW}, bids) - 1)) AS block",
        )
        .selectExpr(
            "source_key",
            "target",
            "block",
            "-target / (2 * block + 1) AS falling_quotient",
        )
    )
    ranked, _ = add_global_row_number(
        bids, ["falling_quotient", "source_key", "block"], "place"
    )
    stop_expr = f"least((block + 1) * {block_words}, if(won, {rounded_up}, {rounded_down})) AS stop"
    return (
        ranked.withColumn("won", col("place") < num_slots)
        .selectExpr("source_key", "block", "place", "won", stop_expr)
        .filter(f"stop > block * {block_words}")
    )


def _compute_document_spans(
    doc_offsets: DataFrame, blocks: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Compute the word range of each document copy that overlaps each shard's blocks."""
    first_word = f"greatest(min(block) * {block_words} - start, 0)"
    end_word = "least(max(stop) - start, size)"
    return (
        doc_offsets.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_repeats - 1})) AS copy")
        .selectExpr(
            "doc_id",
            "source_key",
            "size",
            "copy",
            "copy * source_size + offset AS start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
        )
        .join(blocks, ["source_key", "block"])
        .filter("start < stop")
        .groupBy(
            "shard", expr(_SOURCE_FROM_KEY_EXPR), "doc_id", "copy", "size", "start"
        )
        .agg(
            *exprs(
                f"{first_word} AS first_word", f"{end_word} - {first_word} AS n_words"
            )
        )
    )


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = read_corpus(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()
