"""Tests for shared operators: correctness against brute force and partition balance under skew."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute_force import connected_components
from tests.building import at, make_dataframe
from tests.comparing import assert_matches_definition, assert_same_rows
from tunetally import Dataset
from tunetally.operators.components import with_connected_components
from tunetally.operators.joins import find_hot_keys, lookup_join, salted_join
from tunetally.operators.plays import with_next_play
from tunetally.operators.quantiles import compute_exact_percentiles
from tunetally.operators.ranking import number_rows
from tunetally.operators.sessions import listening_sessions
from tunetally.schemas import EVENT


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    keys = ["hot"] * 40 + ["cold", "absent", "hot but absent", None] * 3
    facts = make_dataframe(spark, "key STRING", zip(keys)).repartition(5)
    dimension = make_dataframe(
        spark, "key STRING, n INT", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    for hot_keys in ([], ["hot", "hot but absent"]):
        joined = salted_join(facts, dimension, "key", hot_keys, how)
        assert_same_rows(joined, facts.join(dimension, "key", how))


def test_lookup_join_balances_identical_hot_rows_and_null_keys(
    spark, no_broadcasts, all_partitions
):
    key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    facts = spark.range(0, 30_000, 1, 16).select(key)
    dimension = spark.range(-1, 30_000).toDF("key")
    assert find_hot_keys(facts, "key") == [-1]
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(facts, dimension, "key")) < 1 / 4


def test_row_numbers_are_consecutive_across_range_partitions(spark, all_partitions):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), rng.randrange(5), n)
        for n in range(2000)
    ]
    group_counts, expected = Counter(), []
    for group, score, n in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[group] += 1
        expected.append((group, score, n, group_counts[group]))
    df = make_dataframe(spark, "grp STRING, score INT, n INT", rows)
    assert_same_rows(number_rows(df, ["grp"], [F.desc("score"), "n"]), expected)


@pytest.mark.parametrize(
    "width", [timedelta(seconds=1), timedelta(minutes=7), timedelta(days=9)]
)
def test_next_play_is_independent_of_time_bucket_width(spark, width):
    rng = random.Random(4)
    plays = {
        (rng.choice("uv"), at(minutes=rng.randrange(200)), rng.choice("abc"))
        for _ in range(300)
    }
    plays = sorted(plays)
    expected = [
        (user, track, time, *(next_play[1:] if next_play[0] == user else (None, None)))
        for (user, time, track), next_play in zip(plays, [*plays[1:], (None,)])
    ]
    assert_same_rows(
        with_next_play(make_dataframe(spark, EVENT, expected), width), expected
    )


def test_next_play_distributes_single_hot_user_across_partitions(spark, all_partitions):
    time = F.expr("TIMESTAMP_NTZ'2024-06-03' + id * INTERVAL 10 SECONDS")
    plays = (
        spark.range(40_000).select(F.lit("shared"), F.lit("t"), time).toDF(*EVENT.names)
    )
    assert largest_partition_share(with_next_play(plays)) < 1 / 4


def test_sessions_match_definition_when_split_across_tasks(spark, awkward_dir):
    sessions = listening_sessions(
        Dataset(spark, awkward_dir).listens(), plays_per_task=1
    )
    assert_matches_definition(sessions, awkward_dir, "listening_sessions")


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        n: sorted(rng.randrange(-50, 50) for _ in range(n))
        for n in (1, 2, 19, 20, 21, 500)
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    counts = [(n, v, c) for n in groups for v, c in Counter([*groups[n], None]).items()]
    histogram = make_dataframe(spark, "n INT, value BIGINT, count BIGINT", counts)
    assert_same_rows(
        compute_exact_percentiles(histogram, ["n"], "value", percentiles, band_width=8),
        [
            (n, *(groups[n][math.ceil(p * n / 100) - 1] for p in percentiles.values()))
            for n in groups
        ],
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path_nodes = rng.sample(range(400), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((599, leaf) for leaf in range(400, 600)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)),
    ]
    roots = connected_components(range(910), edges)
    sizes = Counter(roots.values())
    nodes = make_dataframe(spark, "node INT", zip(range(910)))
    assert_same_rows(
        with_connected_components(
            nodes, "node", make_dataframe(spark, "a INT, b INT", edges), "root", "size"
        ),
        [(node, root, sizes[root]) for node, root in roots.items()],
    )
