"""Predict which recently active listeners will churn (not listen in the next two weeks).

Time is measured as `age`: days before the latest listen date. The model is trained at one cutoff,
with features from before it and labels from after it, and evaluated at a later cutoff.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import day_of
from tunetally.models.evaluation import area_under_roc, days_before_latest, report
from tunetally.operators.plays import select_non_null
from tunetally.schemas import DOUBLE
from tunetally.scratch import materialize
from tunetally.sources.tables import store

log = logging.getLogger(__name__)

HORIZON_DAYS = 14
LOOKBACK_DAYS = 28
FEATURES = [
    "idle_days",
    "span_days",
    "log_active_days",
    "log_plays",
    "log_recent_activity",
]

_IDLE_BASELINE_SQL = (
    f"SELECT *, (idle_days + 1) / {HORIZON_DAYS + 1} AS churn_probability FROM __THIS__"
)


def compute_daily_activity(listens: DataFrame) -> DataFrame:
    """Count `plays` per `user_id` and `age`."""
    valid_listens = select_non_null(listens, "user_id", "listen_time")
    daily = valid_listens.groupBy("user_id", day_of().alias("day")).agg(
        F.count("*").alias("plays")
    )
    daily = materialize(daily, "activity")
    return daily.select(
        "user_id", days_before_latest(daily, F.col("day")).alias("age"), "plays"
    )


def examples(
    activity: DataFrame, cutoff_age: int = 0, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build features as of the cutoff for listeners active in the two weeks leading up to it.

    The `churned` label is true if the listener had no listens in the following `horizon` days.
    """
    days_to_cutoff = F.col("age") - cutoff_age
    history_age = F.when(days_to_cutoff >= 0, days_to_cutoff)
    return (
        activity.filter(days_to_cutoff.between(-horizon, LOOKBACK_DAYS - 1))
        .groupBy("user_id")
        .agg(
            F.min(history_age).alias("idle_days"),
            F.max(history_age).alias("span_days"),
            F.log1p(F.count(history_age)).alias("log_active_days"),
            F.log1p(F.sum(F.when(days_to_cutoff >= 0, F.col("plays")))).alias(
                "log_plays"
            ),
            F.log1p(F.sum(F.pow(0.5, history_age / 7))).alias("log_recent_activity"),
            F.every(days_to_cutoff >= 0).alias("churned"),
        )
        .filter(F.col("idle_days") < HORIZON_DAYS)
    )


def fit_before_cutoff(
    activity: DataFrame, cutoff_age: int
) -> tuple[PipelineModel, int]:
    """Fit a model on history up to the cutoff and return it with its label horizon in days.

    A short history is split at its midpoint to leave data for both features and labels. If no
    split yields both classes, the horizon is 0 and the fallback model ranks by idle days alone.
    """
    history = activity.filter(F.col("age") >= cutoff_age)
    # With steady activity, the median age is half the history length and robust to bad timestamps.
    median_age = (
        history.agg(F.percentile(F.col("age") - cutoff_age, 0.5)).first()[0] or 0
    )
    horizon = min(HORIZON_DAYS, int(median_age) + 1)
    while horizon:
        if model := fit(examples(activity, cutoff_age + horizon, horizon)):
            return model, horizon
        horizon //= 2
    log.warning(
        "Too little history to fit a churn model; listeners are ranked by idle days"
    )
    return PipelineModel([SQLTransformer(statement=_IDLE_BASELINE_SQL)]), 0


def fit(training: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if the data has fewer than two classes."""
    labelled = materialize(
        training.withColumn("label", F.col("churned").cast(DOUBLE)), "training"
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel, listeners: DataFrame) -> DataFrame:
    """Add `churn_probability` to a DataFrame returned by `examples`."""
    scored = model.transform(listeners)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "churn_probability", vector_to_array("probability")[1]
        )
    return scored.select(*listeners.columns, "churn_probability")


def score_active_listeners(listens: DataFrame, artifact_dir: str) -> DataFrame:
    """Predict churn for currently active listeners using the model saved in `artifact_dir`."""
    scored = score(
        PipelineModel.load(f"{artifact_dir}/model"),
        examples(compute_daily_activity(listens)),
    )
    return scored.select("user_id", "idle_days", "churn_probability")


def train_and_evaluate(listens: DataFrame, artifact_dir: str) -> tuple[DataFrame, dict]:
    """Train with the last two weeks held out, then save the model and its held-out predictions.

    `model_fitted` in the report is false if the history was too short to fit any model.
    """
    activity = compute_daily_activity(listens)
    model, horizon = fit_before_cutoff(activity, HORIZON_DAYS)
    model.write().overwrite().save(f"{artifact_dir}/model")
    scored = score(model, examples(activity, HORIZON_DAYS))
    predictions = scored.select("user_id", "idle_days", "churned", "churn_probability")
    saved_predictions = store(predictions, f"{artifact_dir}/predictions")
    return saved_predictions, report(
        listens.sparkSession,
        artifact_dir,
        model_auc=area_under_roc(saved_predictions, "churn_probability", "churned"),
        idle_days_auc=area_under_roc(saved_predictions, "idle_days", "churned"),
        training_horizon_days=horizon,
        model_fitted=bool(horizon),
    )
