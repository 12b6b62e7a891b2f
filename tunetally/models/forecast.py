"""Forecast each genre's daily plays as its recent level times a weekday factor.

Weekly seasonality is estimated across all genres, since estimates for small genres are too noisy.
Medians and outlier capping keep a one-off duplicate load or spike from distorting the forecast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.models.evaluation import days_before_latest
from tunetally.operators.kpis import DAY_GENRE, sum_plays
from tunetally.scratch import materialize

HORIZON_DAYS = 7
HISTORY_DAYS = 28
HALF_LIFE_DAYS = 7
# Daily plays are capped (winsorised) at this quantile of the genre's history.
CEILING = 0.9


def forecast_genre_plays(plays: DataFrame, held_out_days: int = 0) -> DataFrame:
    """Forecast one week of plays for each genre with a `play_count` in the preceding four weeks.

    The forecast starts after the latest listen date minus `held_out_days`. Held-out days are
    excluded from training and provide `actual_count`. `baseline_count` is the unweighted daily
    mean over the four weeks.
    """
    daily = materialize(
        sum_plays(plays.filter(F.col("day").isNotNull())), "daily-plays"
    )
    days_ahead = held_out_days - days_before_latest(daily, F.col("day"))
    is_history = days_ahead.between(1 - HISTORY_DAYS, 0)

    day_offsets = F.sequence(F.lit(1 - HISTORY_DAYS), F.lit(HORIZON_DAYS))
    date_spine = (
        daily.filter(is_history)
        .select("track_genre", F.date_sub("day", days_ahead).alias("origin"))
        .distinct()
        .withColumn("step", F.explode(day_offsets))
        .select(F.date_add("origin", "step").alias("day"), "track_genre")
    )
    dense_daily = (
        date_spine.withColumn("listed", F.lit(True))
        .unionByName(daily, allowMissingColumns=True)
        .groupBy(*DAY_GENRE)
        .agg(F.sum("play_count").alias("plays"), F.max("listed").alias("listed"))
        .fillna(0, ["plays"])
        .filter("listed")
        .withColumn("weekday", F.weekday("day"))
        .join(_compute_weekday_factors(daily.filter(is_history)), "weekday", "left")
        .fillna(1.0, ["factor"])
    )

    genre_window = Window.partitionBy("track_genre")
    # Exclude dates with no listens in any genre: they are data gaps or predate the dataset.
    is_observed = is_history & (F.sum("plays").over(Window.partitionBy("day")) > 0)
    adjusted = F.col("adjusted")
    weight = F.when(adjusted.isNotNull(), F.pow(2.0, days_ahead / HALF_LIFE_DAYS))
    level = F.sum(weight * F.least(adjusted, "ceiling")).over(genre_window) / F.sum(
        weight
    ).over(genre_window)
    history_plays = F.sum(F.when(is_history, F.col("plays"))).over(genre_window)
    return (
        dense_daily.withColumn(
            "adjusted", F.when(is_observed, F.col("plays") / F.col("factor"))
        )
        .withColumn(
            "ceiling",
            F.percentile(F.nullif(adjusted, F.lit(0.0)), CEILING).over(genre_window),
        )
        .select(
            *DAY_GENRE,
            F.col("plays").alias("actual_count"),
            (history_plays / HISTORY_DAYS).alias("baseline_count"),
            (level * F.col("factor")).alias("forecast_count"),
        )
        .filter(days_ahead > 0)
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's median daily plays divided by the mean of those medians."""
    weekday_medians = (
        history.groupBy("day")
        .agg(F.sum("play_count").alias("total"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.median("total").alias("typical"))
    )
    mean_of_medians = weekday_medians.agg(F.avg("typical")).scalar()
    return weekday_medians.select(
        "weekday", (F.col("typical") / mean_of_medians).alias("factor")
    )
