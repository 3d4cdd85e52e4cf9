"""Test general-purpose operators against plain Python references on small, skewed and edge-case inputs."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.operators.components import connected_components
from doorplate.operators.joins import lookup_join, many_to_many_join, compute_tile_grid
from doorplate.operators.keys import PrimaryKeyError, find_key_violations
from doorplate.operators.nearest import find_nearest_points
from doorplate.operators.ordering import add_surrogate_key
from doorplate.operators.ranges import range_join_points
from doorplate.operators.sets import union_sizes
from doorplate.operators.similarity import find_similar_lines
from doorplate.operators.tagger import viterbi_decode
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import is_small, materialize
from tests.helpers import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def unmerged_partitions(configure, as_on_a_cluster):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_largest_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_avoids_skew_on_hot_and_null_keys(spark, unmerged_partitions, how):
    df = create_small_dataframe(
        spark,
        [(["hot", None, str(n % 50)][n % 3], n) for n in range(3000)],
        "key string, n int",
    )
    lookup = create_small_dataframe(
        spark,
        [("hot", 0), ("hot", 1), (None, 2), ("7", 3), ("unused", 4)],
        "key string, value int",
    )
    joined = lookup_join(df, lookup, ["key"], how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "key", how)
    )
    assert (
        get_largest_partition_fraction(joined)
        < 0.3
        < get_largest_partition_fraction(df.join(lookup, "key", how))
    )


def test_lookup_join_avoids_skew_on_duplicate_rows(spark, unmerged_partitions):
    df = create_small_dataframe(
        spark, [("1 oak st",)] * 3000 + [("2 elm st",)], "key string"
    ).coalesce(1)
    joined = lookup_join(
        df,
        create_small_dataframe(spark, [("1 oak st", 7)], "key string, value int"),
        ["key"],
    )
    assert Counter(collect_sorted_tuples(joined)) == {
        ("1 oak st", 7): 3000,
        ("2 elm st", None): 1,
    }
    assert get_largest_partition_fraction(joined) < 0.3


@pytest.mark.parametrize("left_rows, right_rows", [(150, 150), (3, 3000), (3000, 3)])
def test_many_to_many_join_avoids_skew_with_hot_key_on_either_side(
    spark, unmerged_partitions, left_rows, right_rows
):
    left, right = (
        create_small_dataframe(
            spark, [(n % 3 and n, n) for n in range(size)], f"key int, {name} int"
        )
        for name, size in (("a", left_rows), ("b", right_rows))
    )
    joined = many_to_many_join(left, right, ["key"])
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        left.join(right, "key")
    )
    assert get_largest_partition_fraction(joined) < 0.3


def test_many_to_many_join_avoids_skew_with_hot_key_in_small_files(spark):
    left, right = (
        materialize(
            spark.range(0, 3000, 1, 1).selectExpr(
                "IF(id < 2900, 0, id) AS key", f"id AS {name}"
            )
        )
        for name in "ab"
    )
    assert is_small(left) and is_small(right)
    joined = many_to_many_join(left, right, ["key"])
    baseline = left.join(right, "key")
    checksum_exprs = ["count(*) AS pairs", "bit_xor(xxhash64(key, a, b)) AS digest"]
    assert collect_sorted_tuples(
        joined.selectExpr(*checksum_exprs)
    ) == collect_sorted_tuples(baseline.selectExpr(*checksum_exprs))
    assert (
        get_largest_partition_fraction(joined)
        < 0.4
        < get_largest_partition_fraction(baseline)
    )


@pytest.mark.parametrize("most_right_rows", [None, 1])
def test_many_to_many_join_skips_shuffle_when_small_side_has_no_hot_keys(
    spark, most_right_rows
):
    skewed = materialize(
        spark.range(0, 30_000, 1, 1).selectExpr("0L AS key", "id AS a")
    )
    joined = many_to_many_join(
        skewed,
        materialize(spark.range(5).selectExpr("id AS key", "id AS b")),
        ["key"],
        most_right_rows,
    )
    assert joined.count() == 30_000 and get_largest_partition_fraction(joined) == 1


def test_tile_grid_reflects_relative_input_sizes():
    assert compute_tile_grid(10**9, 1, 400) == (400, 1)
    assert compute_tile_grid(1, 10**9, 400) == (1, 400)
    assert compute_tile_grid(10**6, 10**6, 400) == (20, 20)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(400, 600)), (5000, 5000)]
    edges += [
        (chance.randrange(1000, 1300), chance.randrange(1000, 1300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
            )
        ),
        expected,
    )


def test_union_sizes_counts_distinct_members_per_group(spark, chance):
    set_members = {(0, n) for n in range(100)} | {
        (chance.randrange(20), chance.randrange(150)) for _ in range(200)
    }
    group_sets = {
        (chance.randrange(40), chance.choice([0, chance.randrange(25)]))
        for _ in range(120)
    }
    expected = Counter(
        group
        for group, _ in {
            (g, member)
            for (g, a), (b, member) in product(group_sets, set_members)
            if a == b
        }
    )
    sizes = union_sizes(
        create_small_dataframe(spark, group_sets, "g int, s int"),
        create_small_dataframe(spark, set_members, "s int, m int"),
        "n",
    )
    assert dict(collect_sorted_tuples(sizes)) == expected


def test_surrogate_keys_are_gapless_across_duplicate_rows(spark, chance, monkeypatch):
    monkeypatch.setattr("doorplate.operators.ordering.COPIES_PER_RUN", 7)
    rows = [(5, "same")] * 100 + [
        (chance.randrange(10), chance.choice("abc")) for _ in range(200)
    ]
    keyed = add_surrogate_key(
        create_small_dataframe(spark, rows, "`a.b` int, note string").repartition(5),
        ["a.b"],
    )
    assert collect_sorted_tuples(keyed) == [
        (n, *row) for n, row in enumerate(sorted(rows), start=1)
    ]


def test_missing_key_column_raises_primary_key_error(spark):
    with pytest.raises(PrimaryKeyError, match="not among the columns"):
        find_key_violations(spark.range(1), "code")


def test_finds_nearest_points_in_and_around_dense_cells(spark, chance, monkeypatch):
    monkeypatch.setattr("doorplate.operators.nearest.POINTS_PER_CELL", 20)

    def generate_points(count):
        spreads = chance.choices([8, 100, 3000], k=count)
        return [
            (n, float(chance.randint(-s, s)), float(chance.randint(-s, s)))
            for n, s in enumerate(spreads)
        ]

    queries = generate_points(300) + [(300, 9000.0, 0.0)]
    points = generate_points(600) + [(600, 9300.0, 400.0)]
    expected = []
    for query_id, *query_coords in queries:
        distance, point_id = min(
            (math.dist(query_coords, point_coords), point_id)
            for point_id, *point_coords in points
        )
        expected.append(
            (query_id, point_id, distance)
            if distance <= 500
            else (query_id, None, None)
        )
    dfs = (
        create_small_dataframe(
            spark, rows, "id int, x_coordinate double, y_coordinate double"
        )
        for rows in (queries, points)
    )
    assert_same_rows(
        collect_sorted_tuples(
            find_nearest_points(*dfs), "id", "point_id", "distance_feet"
        ),
        expected,
    )


def test_range_join_handles_any_range_width(spark, chance):
    numbers = [
        0,
        2**63 - 1,
        *(chance.randrange(2 ** chance.randrange(1, 63)) for _ in range(100)),
    ]
    ranges = [
        (0, 2**63 - 1),
        (16, 31),
        (15, 16),
        *(sorted(chance.choices(numbers, k=2)) for _ in range(50)),
    ]
    actual = range_join_points(
        create_small_dataframe(spark, ranges, "low bigint, high bigint"),
        create_small_dataframe(spark, zip(numbers), "number bigint"),
        [],
    )
    expected = [
        (low, high, n)
        for (low, high), n in product(ranges, numbers)
        if low <= n <= high
    ]
    assert_same_rows(collect_sorted_tuples(actual, "low", "high", "number"), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_similar_lines_regardless_of_length(spark, chance, threshold):
    base_lines = [
        "".join(chance.choices("abcde123", k=length))
        for length in (2, 3, 4, 5, 9, 12, 20, 40, 50, 55, 70, 400)
    ]

    def generate_variants():
        deletions = [
            (line, chance.randrange(len(line)), chance.randrange(len(line) // 3 + 1))
            for line in base_lines * 6
        ]
        return list(
            enumerate(
                [
                    *base_lines,
                    "aaaa",
                    *(
                        line[:start] + line[start + length :]
                        for line, start, length in deletions
                    ),
                ]
            )
        )

    def get_trigrams(line):
        return {line[n : n + 3] for n in range(len(line) - 2)}

    sides = generate_variants(), generate_variants()
    expected = [
        (left_id, right_id, similarity)
        for (left_id, left), (right_id, right) in product(*sides)
        if (
            similarity := len(get_trigrams(left) & get_trigrams(right))
            / (len(get_trigrams(left) | get_trigrams(right)) or 1)
        )
        >= threshold
    ]
    actual = find_similar_lines(
        *(create_small_dataframe(spark, side, "id int, line string") for side in sides),
        threshold,
    )
    assert_same_rows(collect_sorted_tuples(actual), expected)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(2)
    lengths = np.array([1, 4, 2, 5])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(4, 4))

    def find_best_path(sequence):
        def score_path(path):
            return (
                sequence[range(len(path)), path].sum()
                + transitions[(3, *path), (*path, 3)].sum()
            )

        return max(product(range(3), repeat=len(sequence)), key=score_path)

    expected = [
        state
        for sequence in np.split(emissions, lengths.cumsum()[:-1])
        for state in find_best_path(sequence)
    ]
    assert viterbi_decode(emissions, lengths, transitions).tolist() == expected
