"""Taste segments: k-means clustering of each listener's genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.catalog import track_labels
from tunetally.operators.joins import lookup_join
from tunetally.operators.plays import deduplicate_plays
from tunetally.operators.ranking import number_rows
from tunetally.schemas import INT
from tunetally.scratch import materialize
from tunetally.sources.tables import write_table


def segment_listeners(
    listens: DataFrame, songs: DataFrame, output_dir: str, k: int = 8, restarts: int = 2
) -> DataFrame:
    """Return each listener's `segment` and `distance` from its centroid.

    Each segment's size and mean share of every genre are written to `<output_dir>/segments`.
    """
    labels = track_labels(songs)
    genres = number_rows(
        labels.select("track_genre").distinct(), [], ["track_genre"], "axis"
    )
    listeners = materialize(
        _compute_genre_shares(listens, labels, materialize(genres, "genres")), "mixes"
    )
    # Many listeners share a distribution, often a single genre, so cluster each distinct one once.
    distributions = listeners.groupBy("mix", "shares").agg(
        F.count("*").alias("listeners")
    )
    distributions = _fill_empty_segments(
        _cluster(materialize(distributions, "mixes"), k, restarts), k
    )

    segments = materialize(_summarize_segments(distributions), "segments")
    shares = segments.select(
        "segment", "size", F.posexplode("mean").alias("index", "mean_share")
    )
    profile = shares.join(genres, F.col("axis") == F.col("index") + 1).drop(
        "index", "axis"
    )
    write_table(profile, f"{output_dir}/segments", "parquet")

    assignments = distributions.join(segments, "segment").select(
        "mix", "segment", _distance().alias("distance")
    )
    return lookup_join(listeners, assignments, "mix", "inner").select(
        "user_id", "genre_plays", "segment", "distance"
    )


def _compute_genre_shares(
    listens: DataFrame, labels: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return each listener's vector of genre `shares`, with its hash as the key `mix`."""
    plays = lookup_join(
        deduplicate_plays(listens), labels, "track_id", "inner", listens
    )
    counts = (
        lookup_join(
            plays.groupBy("user_id", "track_genre").count(),
            genres,
            "track_genre",
            "inner",
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("genre_plays"),
            F.map_from_entries(F.collect_list(F.struct("axis", "count"))).alias(
                "counts"
            ),
        )
    )
    shares = F.transform(
        F.sequence(F.lit(1), F.lit(genres.count())),
        lambda genre_index: F.coalesce(F.col("counts")[genre_index], F.lit(0))
        / F.col("genre_plays"),
    )
    distributions = counts.select("user_id", "genre_plays", shares.alias("shares"))
    return distributions.withColumn("mix", F.md5(F.col("shares").cast("string")))


def _cluster(distributions: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add the `segment` from the lowest-cost of several k-means runs."""
    if distributions.count() <= k:
        return distributions.withColumn("segment", F.lit(0))
    points = distributions.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(
        k=k, weightCol="listeners", predictionCol="segment", maxIter=60, tol=1e-3
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(points).drop("features"), "clusters")


def _fill_empty_segments(distributions: DataFrame, k: int) -> DataFrame:
    """Fill each empty segment with the point farthest from its centroid, skipping singletons."""
    used_segments = {
        row.segment for row in distributions.select("segment").distinct().collect()
    }
    for segment in sorted(set(range(k)) - used_segments):
        candidates = distributions.join(
            _summarize_segments(distributions).filter("mixes > 1"), "segment"
        )
        farthest = candidates.orderBy(_distance().desc(), "mix").select("mix").first()
        if farthest is None:
            break
        new_segment = (
            F.when(F.col("mix") == farthest.mix, segment)
            .otherwise(F.col("segment"))
            .cast(INT)
        )
        distributions = distributions.withColumn("segment", new_segment)
    return distributions


def _summarize_segments(distributions: DataFrame) -> DataFrame:
    centroid = Summarizer.mean(array_to_vector("shares"), F.col("listeners"))
    return distributions.groupBy("segment").agg(
        F.sum("listeners").alias("size"),
        F.count("*").alias("mixes"),
        vector_to_array(centroid).alias("mean"),
    )


def _distance() -> Column:
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
