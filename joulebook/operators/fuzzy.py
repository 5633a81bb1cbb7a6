"""Exact edit-distance join of strings, without a cross join.

Two blocking strategies generate candidate pairs, and neither has false negatives:

* Deletion variants. Strings within k edits become equal when up to k characters are deleted from each. Only
  similar strings share such a variant, but a string of length n has about n^k of them.
* Segments. If a string is split into k + 1 segments, k edits leave at least one intact. This needs few keys at
  any length, but a common segment such as "republicof" can become a hot key.

Long strings are therefore blocked by segment. Short strings, and long ones with hot segments, use deletion variants.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from joulebook.functions.expressions import exprs, number
from joulebook.operators.joins import prepare_skew_lookup
from joulebook.operators.reshape import repartition_across_cores
from joulebook.sources.scratch import checkpoint_rows


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int = 2,
    short_length: int = 32,
    candidate_cost: float = 16,
) -> DataFrame:
    """Return `(left_text, right_text, distance)` for all pairs of distinct `text` values within `max_edits`.

    `candidate_cost` is the cost of verifying one candidate, relative to generating one deletion variant. A segment
    is hot if verifying its candidates would cost more than generating a string's variants. `candidate_cost` and
    `short_length` only select the blocking strategy and never change the result.
    """
    combined = left.selectExpr("text", "true AS is_left").unionByName(
        right.selectExpr("text", "false AS is_left")
    )
    strings = checkpoint_rows(
        combined.distinct().selectExpr(
            "*", "length(text) AS size", "monotonically_increasing_id() AS id"
        )
    )
    segments = _find_shared_segments(
        _generate_segment_keys(strings, max_edits, short_length),
        max_edits,
        candidate_cost,
    )
    hot_ids = segments.filter("is_crowded").select("id", "is_crowded").distinct()
    is_short = f"size <= {short_length:d} + if(is_left, 0, {max_edits:d})"
    variants = _generate_deletion_keys(
        strings.join(hot_ids, "id", "left").filter(f"{is_short} OR is_crowded"),
        max_edits,
    )
    return (
        _generate_candidate_pairs(
            segments.filter("NOT is_crowded").drop("is_crowded").unionByName(variants)
        )
        .join(
            strings.filter("is_left").selectExpr("id AS left_id", "text AS left_text"),
            "left_id",
        )
        .join(
            strings.filter("NOT is_left").selectExpr(
                "id AS right_id", "text AS right_text"
            ),
            "right_id",
        )
        .select(
            "left_text",
            "right_text",
            levenshtein("left_text", "right_text", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _find_shared_segments(
    keys: DataFrame, max_edits: int, candidate_cost: float
) -> DataFrame:
    """Return the segment keys that occur on both sides, flagging hot keys with `is_crowded`."""
    estimated_variants = f"pow(whole, {max_edits}) / {math.factorial(max_edits)}"
    shared_keys = (
        keys.groupBy("key")
        .agg(
            *exprs(
                "least(count_if(is_left), count_if(NOT is_left)) AS candidates",
                "max(whole) AS whole",
            )
        )
        .filter("candidates > 0")
        .selectExpr(
            "key",
            f"candidates * {number(candidate_cost)} > {estimated_variants} AS is_crowded",
        )
    )
    return checkpoint_rows(
        keys.drop("whole").join(prepare_skew_lookup(shared_keys), "key")
    )


def _generate_candidate_pairs(keys: DataFrame) -> DataFrame:
    """Return the distinct pairs of left and right string ids that share a blocking key."""
    left = keys.filter("is_left").selectExpr("key", "id AS left_id")
    right = keys.filter("NOT is_left").selectExpr("key", "id AS right_id")
    # Force a sort-merge join: Spark's size estimate ignores the explode fan-out and could trigger a broadcast.
    return left.hint("merge").join(right, "key").drop("key").distinct()


def _generate_segment_keys(
    strings: DataFrame, max_edits: int, short_length: int
) -> DataFrame:
    """Hash the segments of each long left string, and each right substring that could match such a segment.

    `whole` is the length of the left string being split. Edits before a segment offset it by `shift`, and edits
    after it must account for the remaining difference in length.
    """
    offsets = f"if(is_left, array(0), sequence(-{max_edits}, {max_edits}))"
    return (
        strings.selectExpr("*", f"explode({offsets}) AS stretch")
        .selectExpr("*", "size + stretch AS whole", f"explode({offsets}) AS shift")
        .filter(
            f"whole > {short_length} AND abs(shift) + abs(shift + stretch) <= {max_edits}"
        )
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr(
            "*",
            f"whole * part DIV {max_edits + 1} AS start",
            f"whole * (part + 1) DIV {max_edits + 1} AS stop",
        )
        .filter("start + shift >= 0 AND stop + shift <= size")
        .withColumn("segment", expr("substr(text, start + shift + 1, stop - start)"))
        .selectExpr("id", "is_left", "whole", "xxhash64(whole, part, segment) AS key")
    )


def _generate_deletion_keys(strings: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each string with up to `max_edits` characters deleted.

    Each iteration deletes at or after the previous position, and the position past the end is a no-op. Only the
    first character in a run of equal characters is deleted, since the others would give duplicate variants.
    """
    variants = repartition_across_cores(strings, "id").selectExpr(
        "id", "is_left", "text", "1 AS start"
    )
    for _ in range(max_edits):
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(start, length(text) + 1)) AS place"
            )
            .filter(
                "place = start OR substr(text, place, 1) != substr(text, place - 1, 1)"
            )
            .selectExpr(
                "id", "is_left", "overlay(text, '', place, 1) AS text", "place AS start"
            )
        )
    return variants.selectExpr("id", "is_left", "xxhash64(text) AS key")
