"""Test the distributed operators against brute-force results, using large-data query plans."""

import statistics
from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from joulebook.functions.expressions import exprs
from joulebook.functions.statistics import pearson_corr
from joulebook.operators import neighbours
from joulebook.operators.batches import build_arrival_time_filters
from joulebook.operators.components import connected_components
from joulebook.operators.fronts import leading_fronts
from joulebook.operators.fuzzy import edit_distance_join
from joulebook.operators.history import build_scd2_history
from joulebook.operators.joins import as_of_join, salted_join
from joulebook.operators.latest import get_latest_values
from joulebook.operators.neighbours import find_nearest_neighbours
from joulebook.operators.numbering import numbered, read_with_row_numbers
from joulebook.operators.ranking import (
    median_from_positions_expr,
    with_positions,
    with_rank,
)
from joulebook.session import settings
from joulebook.sources.tables import create_literal_table
from tests.brute_force import edit_distance
from tests.support import assert_rows_equal, day, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def tied_values(spark):
    rng = Random(1)
    rows = [
        (key, key % 3, 0.0 if rng.random() < 0.4 else float(rng.randint(-30, 30)))
        for key in range(500)
    ]
    return rows, create_literal_table(
        spark, {"key": "int", "part": "int", "value": "double"}, rows
    )


def test_positions_handle_ties_across_range_partitions(tied_values):
    rows, df = tied_values
    expected = []
    for key, part, value in rows:
        group = [other for _, other_part, other in rows if other_part == part]
        expected.append(
            (
                key,
                part,
                value,
                sum(other < value for other in group),
                group.count(value),
                len(group),
            )
        )
    assert_rows_equal(with_positions(df, "value", "key", ["part"]), expected)


@pytest.mark.parametrize("ranges", ["1", "8"])
def test_positions_handle_null_group_key_for_any_partition_count(spark, ranges):
    rows = [(key, None if key % 2 else "a", float(key // 10)) for key in range(100)]
    df = create_literal_table(
        spark, {"key": "int", "part": "string", "value": "double"}, rows
    )
    with settings(spark, {"spark.sql.shuffle.partitions": ranges}):
        assert_rows_equal(
            with_positions(df, "value", "key", ["part"]),
            [(*row, row[0] // 10 * 5, 5, 50) for row in rows],
        )


def test_median_of_odd_and_even_sized_groups(spark):
    rng = Random(2)
    groups = {
        size: [float(rng.randrange(size + 2)) for _ in range(size)]
        for size in range(1, 30)
    }
    rows = [
        (size, key, value)
        for size, values in groups.items()
        for key, value in enumerate(values)
    ]
    df = create_literal_table(
        spark, {"part": "int", "key": "int", "value": "double"}, rows
    )
    medians_df = (
        with_positions(df, "value", "key", ["part"])
        .groupBy("part")
        .agg(*exprs(median_from_positions_expr("value")))
    )
    assert_rows_equal(
        medians_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_rank_puts_nulls_first_and_ignores_floating_point_error(spark):
    values = [None, None, 0.1 + 0.2, 0.3, 0.0, -0.0, -1.0]
    ranked_df = with_rank(
        create_literal_table(
            spark, {"key": "int", "value": "double"}, enumerate(values)
        ),
        "value",
        "rank",
        "key",
    )
    assert_rows_equal(
        collect_tuples(ranked_df, "key", "rank"), enumerate([1, 1, 3, 3, 5, 5, 7])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    lookup_df = create_literal_table(
        spark,
        {"key": "int", "label": "string"},
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
    )
    keys = [1] * 400 + [2] + [4] * 150 + [None] * 150
    skewed_df = create_literal_table(
        spark, {"id": "int", "key": "int"}, enumerate(keys)
    )
    assert_rows_equal(
        salted_join(lookup_df, skewed_df, ["key"], ["id"], how),
        collect_tuples(lookup_df.join(skewed_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "unhex(md5(string(if(id < 2000, 0, id)))) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        joined_df = salted_join(
            skewed_df.groupBy("key").count(), skewed_df, ["key"], ["id"], "left"
        )
    by_partition = (
        joined_df.selectExpr("spark_partition_id() AS task", "count AS size")
        .filter("size > 1")
        .groupBy("task")
    )
    assert max(row_count for _, row_count in by_partition.count().collect()) < 700


def test_as_of_join_ignores_future_records(spark):
    left_df = create_literal_table(
        spark,
        {"key": "string", "year": "int"},
        [("a", 1999), ("a", 2000), ("a", 2009), ("b", 2005)],
    )
    history_rows = [
        ("a", 2000, 1.0),
        ("a", 2005, None),
        ("a", 2010, 3.0),
        ("c", 2000, 4.0),
    ]
    history_df = create_literal_table(
        spark, {"key": "string", "year": "int", "value": "double"}, history_rows
    )
    assert_rows_equal(
        as_of_join(left_df, history_df, ["key"], "year", "since"),
        [
            ("a", 1999, None, None),
            ("a", 2000, 2000, 1.0),
            ("a", 2009, 2005, None),
            ("b", 2005, None, None),
        ],
    )


def test_latest_values_are_resolved_per_column(spark):
    rows = [
        (1, None, 9.0, 9.0, 9.0),
        (1, day(1), 5.0, 5.0, None),
        (1, day(2), 1.0, None, None),
    ]
    schema = {"key": "int", "at": "timestamp_ntz", **dict.fromkeys("abc", "double")}
    df = create_literal_table(spark, schema, [*rows, (1, day(2), 2.0, None, None)])
    assert_rows_equal(get_latest_values(df, ["key"], "abc", "at"), [(1, 2.0, 5.0, 9.0)])


def test_correlation_is_null_for_constant_column_or_single_pair(spark):
    rows = [("constant", 0.1, float(y)) for y in range(50)] + [("single", 1.0, 2.0)]
    rows += [("far from zero", 1e9 + x, -2.0 * x) for x in range(50)]
    df = create_literal_table(
        spark, {"case": "string", "x": "double", "y": "double"}, rows
    ).repartition(7)
    actual = dict(
        collect_tuples(df.groupBy("case").agg(*exprs(pearson_corr("x", "y"))))
    )
    assert actual == {
        "constant": None,
        "single": None,
        "far from zero": pytest.approx(-1, abs=1e-7),
    }


def test_scd2_history_tracks_changes_within_and_across_days(spark):
    rng = Random(3)
    series = {
        key: [
            (day(1, hour), rng.choice([None, 1.0, 1.0, 2.0]))
            for hour in sorted(rng.sample(range(200), size))
        ]
        for key, size in [(None, 150), *((i, i % 25 + 1) for i in range(60))]
    }
    expected = []
    for key, updates in series.items():
        starts = [next(run) for _, run in groupby(updates, lambda update: update[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, version, value, time, end)
            for version, ((time, value), end) in enumerate(zip(starts, ends), 1)
        ]
    rows = [
        (key, time, value) for key, updates in series.items() for time, value in updates
    ]
    df = create_literal_table(
        spark, {"key": "int", "at": "timestamp_ntz", "value": "double"}, rows
    )
    assert_rows_equal(build_scd2_history(df, ["key"], "at", "value"), expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((299, leaf) for leaf in range(200, 300)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(
            create_literal_table(spark, {"a": "int", "b": "int"}, edges)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "short_length, candidate_cost", [(32, 16), (3, 0), (3, 8), (3, 1e9)]
)
def test_edit_distance_join_finds_all_pairs_with_either_candidate_filter(
    spark, short_length, candidate_cost
):
    rng = Random(5)
    alphabet = "aab\N{GOTHIC LETTER AHSA}"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text or "a"

    base_strings = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 12), *range(29, 37)] * 2
    ] + ["a" * 60]
    left, right = (
        {apply_random_edits(base) for base in base_strings * 3} for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edit_distance(a, b, 2)) is not None
    ]
    dfs = (
        create_literal_table(spark, {"text": "string"}, zip(side))
        for side in (left, right)
    )
    assert_rows_equal(
        edit_distance_join(*dfs, 2, short_length, candidate_cost), expected
    )


def test_nearest_neighbours_with_many_cells_and_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = np.vstack(
        [
            rng.dirichlet([0.3] * 5, 500).round(2),
            np.tile(np.eye(5)[:2], (100, 1)),
            np.eye(5),
        ]
    )
    items_df = create_literal_table(
        spark, {"item": "int", "vector": "array<double>"}, enumerate(vectors.tolist())
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    neighbour_ranks = defaultdict(dict)
    for item, rank, neighbour, distance in collect_tuples(
        find_nearest_neighbours(items_df, 4, cell_size=12)
    ):
        assert distance == pytest.approx(distances[item, neighbour], abs=1e-12)
        assert distance == pytest.approx(np.sort(distances[item])[rank - 1], abs=1e-9)
        neighbour_ranks[item][neighbour] = rank
    assert [sorted(neighbour_ranks[item].values()) for item in range(len(vectors))] == [
        [1, 2, 3, 4]
    ] * len(vectors)


def test_oversized_cells_are_split_to_bound_group_size(spark, monkeypatch):
    search_cell = neighbours._search_cell

    def search_with_size_check(queries, candidates, k):
        assert len(candidates) <= 2 * 8 and len(queries) <= 2 * 8 * 16
        return search_cell(queries, candidates, k)

    monkeypatch.setattr(neighbours, "_search_cell", search_with_size_check)
    vectors = np.random.default_rng(8).dirichlet([1] * 8, 900)
    items_df = create_literal_table(
        spark, {"item": "int", "vector": "array<double>"}, enumerate(vectors.tolist())
    )
    nearest_distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[
        :, 1:4
    ]
    actual = collect_tuples(
        find_nearest_neighbours(items_df, 3, cell_size=8, tree_depth=3),
        "item",
        "neighbour_no",
        "distance",
    )
    assert_rows_equal(
        actual,
        [
            (item, index + 1, distance)
            for (item, index), distance in np.ndenumerate(nearest_distances)
        ],
    )


def test_nearest_neighbours_with_fewer_than_k_items(spark):
    items_df = create_literal_table(
        spark,
        {"item": "string", "vector": "array<double>"},
        [("a", [0.0, 0.0]), ("b", [3.0, 4.0])],
    )
    assert_rows_equal(
        find_nearest_neighbours(items_df, 5), [("a", 1, "b", 5.0), ("b", 1, "a", 5.0)]
    )


@pytest.mark.parametrize("slope", [0, -1])
def test_pareto_fronts_match_brute_force(spark, slope):
    rng = Random(7)
    points = [
        (float(x), float(slope * x + rng.randrange(12)))
        for x in rng.choices(range(60), k=400)
    ]
    expected, remaining = [], set(points)
    for front_no in range(1, 6):
        front = {
            p
            for p in remaining
            if not any(q != p and q[0] <= p[0] and q[1] <= p[1] for q in remaining)
        }
        expected += [(*point, front_no) for point in front]
        remaining -= front
    assert_rows_equal(
        leading_fronts(
            create_literal_table(spark, {"x": "double", "y": "double"}, points),
            "x",
            "y",
            5,
        ),
        expected,
    )


def test_duplicate_rows_get_unique_row_numbers(spark):
    with numbered(
        spark.range(100).selectExpr("id % 2 AS value").repartition(5)
    ) as result:
        row_numbers = {row_no for (row_no,) in collect_tuples(result.rows, "row_no")}
    assert (
        len(row_numbers) == 100
        and 0 <= min(row_numbers)
        and max(row_numbers) < result.span < 200
    )


def test_row_numbers_are_independent_of_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 3000, numPartitions=3).write.option(
        "parquet.block.size", 1024
    ).parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = read_with_row_numbers(spark, path, {"id": "bigint"})
        assert_rows_equal(result.rows, zip(range(3000), range(result.span)))


@pytest.mark.parametrize(
    "days, sizes", [([1, 2, 4, 7, 10], [2, 1, 2]), ([5, 5], [2]), ([], [0])]
)
def test_arrival_time_filters_match_each_row_exactly_once(spark, days, sizes):
    df = create_literal_table(
        spark, {"received_at": "timestamp_ntz"}, zip(map(day, days))
    )
    assert [
        df.filter(condition).count()
        for condition in build_arrival_time_filters([df], 3)
    ] == sizes
