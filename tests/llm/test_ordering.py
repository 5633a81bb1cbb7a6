"""Tests for ID encoding, global row numbers and cumulative offsets across partitions and Arrow batches."""

from itertools import accumulate
from random import Random

import pytest

from joulebook.llm import ordering
from joulebook.llm.ordering import (
    encode_content_as_ids,
    encode_keys_as_ids,
    add_shuffled_offset,
    add_global_row_number,
)
from joulebook.session import settings
from joulebook.sources.tables import create_literal_table
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("routed_by", [None, 1])
def test_ids_compare_like_keys_when_all_partition_hashes_collide(spark, routed_by):
    rng = Random(0)
    rows = [
        (row_id, 7, "hot" if row_id % 2 else f"key {rng.randrange(40)}")
        for row_id in range(400)
    ]
    df = create_literal_table(
        spark, {"row": "int", "route": "int", "value": "string"}, rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        encoded_df = encode_keys_as_ids(df, ["route", "value"], ["row"], routed_by)
    ids_by_row = dict(collect_tuples(encoded_df))
    pairs = sorted({(value, ids_by_row[row_id]) for row_id, _, value in rows})
    assert len(ids_by_row) == len(rows) and len(pairs) == len(
        {value for _, _, value in rows}
    )
    assert len(set(ids_by_row.values())) == len(pairs)
    assert routed_by or [key_id for _, key_id in pairs] == sorted(
        set(ids_by_row.values())
    )
    partition_sizes_df = (
        encoded_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 100


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_content_ids_are_unique_per_value_and_hot_key_does_not_cause_skew(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (row_id, 7, "hot" if row_id % 2 else f"key {row_id % 80}")
        for row_id in range(1000)
    ]
    rows += [
        (1000, 8, "alone"),
        (1001, 9, "collides"),
        (1002, 9, "with this"),
        (1003, 10, "alone too"),
    ]
    df = create_literal_table(
        spark, {"row": "int", "route": "int", "value": "string"}, rows
    )
    encoded_df = encode_content_as_ids(df, "value", "route", ["row"])
    ids_by_row = dict(collect_tuples(encoded_df))
    pairs = {(value, ids_by_row[row_id]) for row_id, _, value in rows}
    assert (
        len(pairs)
        == len({value for _, _, value in rows})
        == len(set(ids_by_row.values()))
    )
    partition_sizes = [
        size
        for _, size in encoded_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < 500


def test_global_row_numbers_are_consecutive(spark):
    numbered_df, total = add_global_row_number(
        spark.range(100).selectExpr("-id AS value"), ["value"], "place"
    )
    assert total == 100 and sorted(collect_tuples(numbered_df)) == [
        (row_number - 99, row_number) for row_number in range(100)
    ]


def test_shuffled_offsets_are_contiguous_per_group_and_independent_of_partition_count(
    spark,
):
    df = spark.range(200).selectExpr("id", "id % 2 AS part", "id % 7 + 1 AS size")
    results = []
    for partitions in ("1", "8"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                sorted(
                    collect_tuples(
                        add_shuffled_offset(df, "part", "size", ["id"], "offset")
                    )
                )
            )
    assert results[0] == results[1]
    offsets, sizes = zip(
        *sorted((offset, size) for _, part, size, offset in results[0] if part)
    )
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
