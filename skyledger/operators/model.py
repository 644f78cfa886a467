"""Launch outcome model: logistic regression on rocket, launchpad, year and flight history.

Features of a completed launch use only launches before it (running counts from
:mod:`skyledger.operators.sequence`, so hot rockets and pads stay balanced); an upcoming launch
uses the full completed history of its rocket and launchpad. Training and scoring run in MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import rates as R
from skyledger.operators import sequence

FEATURES = ("rocket_rate", "rocket_log_flights", "pad_rate", "pad_log_flights", "year_index", "flight_number_d")
_ORDER = ["launch_date_utc", "launch_id"]


def _smoothed(wins: Column, tries: Column, prior: float = 0.9, weight: float = 2.0) -> Column:
    """Success rate pulled toward ``prior`` by ``weight`` pseudo-launches, defined at zero history."""
    return (wins + F.lit(prior * weight)) / (tries + F.lit(weight))


def _history(done: DataFrame, key: str, prefix: str) -> DataFrame:
    win = F.when(F.col("is_success") == F.lit(True), 1).otherwise(0)
    rows = done.select("launch_id", key, "launch_date_utc", "is_success")
    numbered = sequence.number(rows, key, _ORDER, F.to_date("launch_date_utc"), {"wins": win})
    return numbered.select("launch_id", _smoothed(F.col("wins"), F.col("seq")).alias(f"{prefix}_rate"),
                           F.log1p(F.col("seq").cast("double")).alias(f"{prefix}_log_flights"))


def _totals(done: DataFrame, key: str, prefix: str) -> DataFrame:
    g = done.groupBy(key).agg(R.successes().alias("_w"), F.count(F.lit(1)).alias("_n"))
    return g.select(key, _smoothed(F.col("_w"), F.col("_n")).alias(f"{prefix}_rate"),
                    F.log1p(F.col("_n").cast("double")).alias(f"{prefix}_log_flights"))


def _common(df: DataFrame) -> DataFrame:
    return df.withColumn("year_index", (R.utc_year() - F.lit(2000)).cast("double")) \
        .withColumn("flight_number_d", F.coalesce(F.col("flight_number").cast("double"), F.lit(0.0)))


def training_rows(launches: DataFrame) -> DataFrame:
    """Completed launches with a known outcome, features from earlier launches only, and a label."""
    done = launches.where(R.completed()).select(
        "launch_id", F.coalesce("rocket_id", F.lit("")).alias("rocket_id"),
        F.coalesce("launchpad_id", F.lit("")).alias("launchpad_id"), *_ORDER[:1], "is_success", "flight_number")
    rocket = _history(done, "rocket_id", "rocket")
    pad = _history(done, "launchpad_id", "pad")
    rows = _common(done.join(rocket, "launch_id").join(pad, "launch_id"))
    return rows.where(F.col("is_success").isNotNull()).withColumn("label", F.col("is_success").cast("double"))


def upcoming_rows(launches: DataFrame) -> DataFrame:
    done = launches.where(R.completed()).select(
        F.coalesce("rocket_id", F.lit("")).alias("rocket_id"), F.coalesce("launchpad_id", F.lit("")).alias(
            "launchpad_id"), "is_success")
    up = launches.where(F.col("is_upcoming") == F.lit(True)).select(
        "launch_id", "mission_name", "launch_date_utc", "flight_number",
        F.coalesce("rocket_id", F.lit("")).alias("rocket_id"), F.coalesce("launchpad_id", F.lit("")).alias(
            "launchpad_id"))
    j = up.join(_totals(done, "rocket_id", "rocket"), "rocket_id", "left").join(
        _totals(done, "launchpad_id", "pad"), "launchpad_id", "left")
    fill = {"rocket_rate": 0.9, "pad_rate": 0.9, "rocket_log_flights": 0.0, "pad_log_flights": 0.0}
    return _common(j.fillna(fill))


def fit(train: DataFrame):
    """Standardised features and an L2-regularised logistic regression, as one fitted pipeline."""
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50)]
    return Pipeline(stages=stages).fit(train)


def held_out_scores(rows: DataFrame, cutoff_quantile: float = 0.8) -> dict[str, float]:
    """Scores on the latest launches of a model trained only on earlier ones.

    ``auc`` is the area under the ROC curve; ``brier`` the mean squared error of the predicted
    probability and ``brier_base`` that of always predicting the training success rate.
    """
    cutoff = rows.approxQuantile("year_index", [cutoff_quantile], 0.001)[0]
    train, test = rows.where(F.col("year_index") < cutoff), rows.where(F.col("year_index") >= cutoff)
    scored = fit(train).transform(test).withColumn("_p", vector_to_array("probability")[1])
    base = train.agg(F.avg("label")).first()[0]
    err = scored.agg(F.avg((F.col("_p") - F.col("label")) ** 2).alias("brier"),
                     F.avg((F.lit(base) - F.col("label")) ** 2).alias("brier_base")).first()
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    return {"auc": auc, "brier": err.brier, "brier_base": err.brier_base}


def score_upcoming(launches: DataFrame) -> DataFrame:
    """Success probability of each upcoming launch from a model trained on all completed launches.

    The training rows are persisted while the scaler and the regression iterate over them, so the
    feature pipeline runs once rather than once per pass.
    """
    train = training_rows(launches).persist()
    try:
        model = fit(train)
    finally:
        train.unpersist()
    scored = model.transform(upcoming_rows(launches))
    return scored.select("launch_id", "mission_name", "launch_date_utc", "rocket_id", "launchpad_id",
                         vector_to_array("probability")[1].alias("success_probability"))
