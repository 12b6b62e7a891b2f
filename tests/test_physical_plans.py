"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from tunetally import Dataset, genre_stats, scratch, top_songs_per_genre
from tunetally.operators.plays import transitions


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", explain_plan(df), re.MULTILINE))


@pytest.mark.parametrize("kpi", [genre_stats, top_songs_per_genre])
@pytest.mark.parametrize("large_tables", [False, True])
def test_kpis_prune_listen_columns_and_avoid_python_udfs(
    spark, small_dir, request, kpi, large_tables
):
    if large_tables:
        request.getfixturevalue("no_broadcasts")
    result = kpi(Dataset(spark, small_dir).enriched())
    plan = explain_plan(result)
    assert "struct<user_id:string,track_id:string,listen_time:timestamp_ntz>" in plan
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|Expand", plan)
    assert count_plan_nodes(result, "BroadcastHashJoin") == (0 if large_tables else 2)
    assert ("_salt" in plan) == large_tables


def test_top_songs_applies_window_group_limit_before_and_after_shuffle(
    spark, small_dir
):
    assert (
        count_plan_nodes(
            top_songs_per_genre(Dataset(spark, small_dir).enriched()),
            "WindowGroupLimit",
        )
        == 2
    )


def test_transitions_reuses_single_scan_with_predicate_pushdown(spark, small_dir):
    result = transitions(Dataset(spark, small_dir).listens())
    result.collect()
    final_plan = explain_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(track_id)" in explain_plan(
        result
    )


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    root = scratch.get_shared_root(spark).removeprefix("file:")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(root in file for file in files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_unconfigured_session(master: str):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=dirs.append,
            getCheckpointDir=lambda: dirs[-1],
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_shared_root(make_unconfigured_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_unconfigured_session("yarn"))
