"""Tests that compare sketch estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import run_sql_definition
from tunetally.reports import queries
from tunetally.reports.sketches import heavy_hitter_tracks
from tunetally.streaming.queries import stream_approx_genre_stats


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - n) <= min(n, 0.05 * n + 2) for key, n in exact.items()
    )


def test_listener_rollup(spark, folder):
    rows = queries.approx_listener_rollup(spark, folder).collect()
    estimates = {row[:-1]: row[-1] for row in rows}
    exact = {
        row[:-1]: row[-1] for row in run_sql_definition(folder, "exact_listener_rollup")
    }
    assert_close_counts(estimates, exact)


def test_listen_time_quantiles(spark, folder):
    exact = dict(run_sql_definition(folder, "daily_listen_times"))
    rows = queries.approx_listen_time_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for genre, n, *estimates in rows:
        times = exact[genre]
        assert n == len(times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(times, estimate) + 1
            max_rank = bisect_right(times, estimate)
            assert min_rank <= max_rank
            assert min_rank <= math.ceil((quantile + 0.005) * n)
            assert max_rank >= math.floor((quantile - 0.005) * n)


def test_heavy_hitters(spark, folder):
    exact = {
        row[:2]: row[2:] for row in run_sql_definition(folder, "weekly_track_plays")
    }
    reported = {
        row[:2]: row[2:] for row in queries.heavy_hitter_tracks(spark, folder).collect()
    }
    assert all(
        key in reported
        for key, (plays, total) in exact.items()
        if plays >= 0.005 * total
    )
    for key, (week_plays, estimate) in reported.items():
        plays, total = exact[key]
        assert week_plays == total and plays >= 0.004 * total
        assert abs(estimate - plays) <= 0.001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    track_expr = "if(id % 1000 < 5, 'in', if(id % 10000 > 9960, 'out', string(id)))"
    listens = spark.range(0, 1_000_000, 1, 20).selectExpr(
        f"{track_expr} AS track_id", "TIMESTAMP_NTZ'2024-06-04' AS listen_time"
    )
    (row,) = heavy_hitter_tracks(listens).collect()
    assert (row.track_id, row.week_plays) == ("in", 1_000_000)
    assert row.approx_plays == pytest.approx(5_000, abs=500)
