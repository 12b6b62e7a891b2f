"""Entry points that run each model on a dataset directory, as functions of `(spark, data_dir)`.

Models, profiles and evaluation metrics are written to a new scratch directory; metrics are logged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.dataset import Dataset
from tunetally.models import churn, forecast, genre_labels, segments
from tunetally.schemas import LONG
from tunetally.scratch import new_scratch_path


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener to one of eight taste segments."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_listeners(
        dataset.listens(), dataset.songs(), new_scratch_path(spark, "segments")
    )


def predict_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every track without using the track's own labels."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "genres")
    predictions, _ = genre_labels.predict_and_evaluate(
        dataset.songs(), dataset.listens(), output_dir
    )
    label_count = F.size("labels").cast(LONG).alias("label_count")
    return predictions.select("track_id", label_count, "predicted_genre", "confidence")


def predict_listener_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual listener churn for the final two weeks."""
    listens = Dataset(spark, data_dir).listens()
    return churn.train_and_evaluate(listens, new_scratch_path(spark, "churn"))[0]


def forecast_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's forecast for the final week, with actual plays and a flat baseline."""
    plays = Dataset(spark, data_dir).track_plays()
    return forecast.forecast_genre_plays(plays, held_out_days=forecast.HORIZON_DAYS)
