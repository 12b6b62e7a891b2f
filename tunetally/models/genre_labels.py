"""Genre prediction for every track, used to fill missing labels and flag suspect ones.

The model learns the label distribution of each feature (the `clue` column): an artist, an album or
a listener. The prediction is a weighted vote of a track's features. The track's own labels are
first subtracted from the counts, which gives an exact leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.aggregates import most_counted
from tunetally.models.evaluation import report
from tunetally.operators.catalog import (
    get_track_artists,
    get_track_genres,
    track_labels,
)
from tunetally.operators.joins import lookup_join
from tunetally.operators.plays import select_non_null
from tunetally.scratch import materialize
from tunetally.sizing import repartition_by_keys
from tunetally.sources.tables import store

# Per feature type: (vote weight, amount of evidence at which it reaches half that weight).
# The catalogue-wide feature acts as a prior for tracks that have no other features.
FEATURE_TYPE_PARAMS = {
    "artist": (1.0, 0.2),
    "album": (1.0, 0.2),
    "listener": (1.0, 1.0),
    "catalog": (0.05, 0.2),
}


def predict_genres(songs: DataFrame, listens: DataFrame) -> DataFrame:
    """Return each track's `labels`, `predicted_genre` and `confidence` (that genre's vote share)."""
    labels = F.collect_list("track_genre").alias("labels")
    tracks = materialize(
        get_track_genres(songs).groupBy("track_id").agg(labels), "labels"
    )
    features = _build_features(songs, listens)
    labelled_features = materialize(
        lookup_join(features, tracks, "track_id", "inner", listens), "clues"
    )
    # Keep each feature's counts in one row through the shuffles; explode after partitioning by track.
    with_counts = lookup_join(
        labelled_features, _count_labels(labelled_features), "clue", "inner"
    ).drop("clue")

    own_count = F.array_contains("labels", F.col("genre")).cast("int")
    leave_one_out_total = F.col("total") - F.size("labels")
    evidence = (
        repartition_by_keys(with_counts, "track_id", like=features)
        .select(
            "track_id",
            "kind",
            "labels",
            "total",
            F.inline(F.arrays_zip("genre", "count")),
        )
        .filter(F.col("count") > own_count)
        .groupBy("track_id", "kind", "genre")
        .agg(
            F.sum((F.col("count") - own_count) / (leave_one_out_total + 1)).alias(
                "evidence"
            )
        )
    )
    type_evidence = F.sum("evidence").over(Window.partitionBy("track_id", "kind"))
    predictions = (
        evidence.withColumn(
            "vote",
            _get_feature_param(0)
            * F.col("evidence")
            / (type_evidence + _get_feature_param(1)),
        )
        .groupBy("track_id", "genre")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy("track_id")
        .agg(
            most_counted("genre", "votes").alias("predicted_genre"),
            F.try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
        )
    )
    return tracks.join(predictions, "track_id", "left").fillna(0.0, ["confidence"])


def predict_and_evaluate(
    songs: DataFrame, listens: DataFrame, output_dir: str
) -> tuple[DataFrame, dict]:
    """Write predictions to `output_dir` and report accuracy against a majority-class baseline."""
    predictions = store(predict_genres(songs, listens), f"{output_dir}/predictions")
    labelled_count, correct_count = (
        predictions.filter(F.size("labels") > 0)
        .agg(
            F.count("*"),
            F.count_if(F.array_contains("labels", F.col("predicted_genre"))),
        )
        .first()
    )
    majority_count = (
        track_labels(songs)
        .groupBy("track_genre")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    return predictions, report(
        songs.sparkSession,
        output_dir,
        labelled_tracks=labelled_count,
        model_accuracy=correct_count / labelled_count if labelled_count else None,
        commonest_label_accuracy=(
            majority_count / labelled_count if labelled_count else None
        ),
    )


def _build_features(songs: DataFrame, listens: DataFrame) -> DataFrame:
    def hash_feature(feature_type: str, df: DataFrame, value: Column) -> DataFrame:
        return df.select(
            "track_id",
            F.lit(feature_type).alias("kind"),
            F.xxhash64(F.lit(feature_type), value),
        )

    return (
        hash_feature("artist", get_track_artists(songs), F.col("artist"))
        .union(
            hash_feature(
                "album",
                select_non_null(songs, "track_id", "album_name"),
                F.col("album_name"),
            )
        )
        .union(
            hash_feature(
                "listener",
                select_non_null(listens, "track_id", "user_id"),
                F.col("user_id"),
            )
        )
        .union(hash_feature("catalog", songs, F.lit("")))
        .toDF("track_id", "kind", "clue")
        .distinct()
    )


def _count_labels(features: DataFrame) -> DataFrame:
    """Count each feature's tracks per genre, as parallel `genre` and `count` arrays."""
    return (
        features.select("clue", F.explode("labels").alias("genre"))
        .groupBy("clue", "genre")
        .count()
        .groupBy("clue")
        .agg(
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list(F.struct("genre", "count"))).alias("counts"),
        )
        .select("clue", "total", "counts.genre", "counts.count")
    )


def _get_feature_param(index: int) -> Column:
    values = [params[index] for params in FEATURE_TYPE_PARAMS.values()]
    return F.map_from_arrays(F.lit(list(FEATURE_TYPE_PARAMS)), F.lit(values))[
        F.col("kind")
    ]
