"""Tests for model output shape, quality on held-out data, and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import best_kmeans_cost, squared_distances
from tests.building import at, make_dataframe, write_dataset
from tests.comparing import assert_same_rows, run_sql_definition
from tunetally import Dataset, schemas
from tunetally.models import churn, genre_labels, queries
from tunetally.models.forecast import forecast_genre_plays
from tunetally.models.segments import segment_listeners


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data(spark, request) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def group_by_key(pairs) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def make_sequential_listens(tracks_by_user: dict[str, str]) -> list[tuple]:
    """Build each user's listens one minute apart, treating each character as a track ID."""
    return [
        (user, track, at(minutes=minute))
        for user, tracks in tracks_by_user.items()
        for minute, track in enumerate(tracks)
    ]


def pairwise_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def test_segments(spark, data, tmp_path):
    labels = group_by_key(run_sql_definition(data.folder, "track_labels"))
    counts = defaultdict(Counter)
    for user, track, *_ in run_sql_definition(data.folder, "plays"):
        counts[user].update(labels[track])
    genres = sorted(set().union(*labels.values()))

    rows = segment_listeners(data.listens(), data.songs(), str(tmp_path)).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(u, c.total()) for u, c in counts.items() if c]
    )
    points = np.array(
        [[counts[r.user_id][g] / r.genre_plays for g in genres] for r in rows]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(min(8, len(np.unique(points, axis=0)))))

    centroids = np.array(
        [points[segments == s].mean(axis=0) for s in sorted(set(segments))]
    )
    sq_dists = squared_distances(points, centroids)
    assigned_sq_dists = sq_dists[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(
        np.sqrt(assigned_sq_dists), abs=1e-9
    )
    assert np.mean(assigned_sq_dists <= sq_dists.min(axis=1)) >= 0.95
    assert (
        assigned_sq_dists.sum()
        <= 1.25 * best_kmeans_cost(points, len(centroids)) + 1e-9
    )
    for stored in spark.read.parquet(str(tmp_path / "segments")).collect():
        assert stored["size"] == (segments == stored.segment).sum()
        expected_share = centroids[stored.segment, genres.index(stored.track_genre)]
        assert stored.mean_share == pytest.approx(expected_share)


def test_one_segment_per_genre_distribution_when_fewer_than_k(spark, tmp_path):
    tracks_by_user = {"1": "a", "2": "aa", "3": "ab", "4": "aabb", "5": "b"}
    listens = make_sequential_listens(tracks_by_user)
    folder = write_dataset(
        tmp_path, listens=listens, songs=[("a", "A", "rock"), ("b", "B", "pop")]
    )
    rows = queries.listener_segments(spark, folder).collect()
    members = group_by_key((row.segment, row.user_id) for row in rows).values()
    assert sorted(map(sorted, members)) == [["1", "2"], ["3", "4"], ["5"]]


def test_genre_predictions(data, medium_dir, tmp_path):
    labels = group_by_key(run_sql_definition(data.folder, "track_labels"))
    majority_count = max(
        Counter(genre for genres in labels.values() for genre in genres).values()
    )
    tracks = {row[0] for row in run_sql_definition(data.folder, "clean_songs")} - {None}
    labelled_count = len(labels)
    known_genres = set().union(*labels.values())

    predictions, metrics = genre_labels.predict_and_evaluate(
        data.songs(), data.listens(), str(tmp_path)
    )
    rows = predictions.collect()
    assert sorted(row.track_id for row in rows) == sorted(tracks)
    assert all(
        row.predicted_genre in known_genres and 0 <= row.confidence <= 1 for row in rows
    )
    correct_count = sum(row.predicted_genre in labels[row.track_id] for row in rows)
    assert metrics["model_accuracy"] == correct_count / labelled_count
    assert metrics["commonest_label_accuracy"] == majority_count / labelled_count
    if data.folder == medium_dir:
        assert labelled_count - correct_count <= (labelled_count - majority_count) / 2


def test_genre_prediction_has_no_label_leakage(spark, tmp_path):
    other_songs = [
        ("a", "A", "rock", "Ann", "X"),
        ("b", "B", "pop", "Ann;Bo"),
        ("c", "C", "pop", "Cy"),
    ]
    listens = [("1", track) for track in "abt"]
    predictions = set()
    for n, target_genres in enumerate([[None], ["jazz", "pop"]]):
        songs = other_songs + [("t", "T", genre, "Ann", "X") for genre in target_genres]
        folder = write_dataset(tmp_path / str(n), songs=songs, listens=listens)
        row = (
            queries.predict_track_genre(spark, folder).filter("track_id = 't'").first()
        )
        assert row.label_count == 2 * n
        predictions.add((row.predicted_genre, row.confidence))
    assert [genre for genre, _ in predictions] == ["rock"]

    single_track_dir = write_dataset(tmp_path / "alone", songs=other_songs[:1])
    assert_same_rows(
        queries.predict_track_genre(spark, single_track_dir), [("a", 1, None, 0.0)]
    )


def test_churn_beats_idle_days_baseline_and_saved_model_scores_new_data(
    spark, medium_dir, tmp_path
):
    listens = Dataset(spark, medium_dir).listens()
    valid_listens = listens.dropna(subset=["user_id", "listen_time"]).collect()
    days = group_by_key((row.user_id, row.listen_time.date()) for row in valid_listens)
    latest = max(map(max, days.values()))
    cutoff = latest - timedelta(days=14)
    ages = {
        user: [(cutoff - day).days for day in active] for user, active in days.items()
    }
    recent_ages = {user: [age for age in ages[user] if 0 <= age < 14] for user in days}

    predictions, metrics = churn.train_and_evaluate(listens, str(tmp_path))
    rows = predictions.collect()
    expected = [
        (user, min(ages), max(days[user]) <= cutoff)
        for user, ages in recent_ages.items()
        if ages
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    _, idle_days, churned, probabilities = zip(*rows)
    assert metrics["model_auc"] == pytest.approx(pairwise_auc(probabilities, churned))
    assert metrics["idle_days_auc"] == pytest.approx(pairwise_auc(idle_days, churned))
    assert metrics["model_auc"] > metrics["idle_days_auc"]

    scores = churn.score_active_listeners(listens, str(tmp_path)).collect()
    assert {row.user_id for row in scores} == {
        u for u, ds in days.items() if max(ds) > cutoff
    }
    assert all(0 < row.churn_probability < 1 for row in scores)

    day = F.col("listen_time").cast("date")
    masked_listens = listens.filter((day <= cutoff) | (day == latest))
    masked_predictions, _ = churn.train_and_evaluate(
        masked_listens, f"{tmp_path}/blind"
    )
    masked_probabilities = dict(
        masked_predictions.select("user_id", "churn_probability").collect()
    )
    assert masked_probabilities == pytest.approx({row.user_id: row[-1] for row in rows})


def test_churn_falls_back_with_insufficient_training_history(spark, tmp_path):
    listens = [("1", "t", at()), ("2", "t", at(days=5)), ("2", "t", at(days=19))]
    predictions, metrics = churn.train_and_evaluate(
        make_dataframe(spark, schemas.LISTENS, listens), str(tmp_path)
    )
    rows = predictions.collect()
    assert not metrics["model_fitted"]
    assert_same_rows([row[:3] for row in rows], [("1", 5, True), ("2", 0, False)])
    assert all(0 < row.churn_probability < 1 for row in rows)


def test_forecast_learns_weekly_seasonality_and_ignores_outlier_and_holdout(spark):
    counts = [30 if day % 7 == 5 else 10 for day in range(28)] + [999] * 7
    counts[24] = 500
    rows = [(at(days=day).date(), "rock", count) for day, count in enumerate(counts)]
    plays = make_dataframe(
        spark, "day DATE, track_genre STRING, play_count BIGINT", rows
    )
    forecast = forecast_genre_plays(plays, held_out_days=7).orderBy("day").collect()
    assert [row.forecast_count for row in forecast] == pytest.approx(
        [10, 10, 10, 10, 10, 30, 10]
    )
