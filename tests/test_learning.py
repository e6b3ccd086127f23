"""Models and text mining: held-out quality, brute-force pairs, topic properties."""

from __future__ import annotations

from pyspark.sql import functions as F
from recallkit.operators import models


def test_termination_model_close_to_median_on_held_out(spark, tables_small):
    # Durations in the test tables barely depend on class, reason, firm or
    # breadth, so no model can do much better than the median here; the
    # model must at least not be worse by more than 5%.
    features = models.termination_features(spark.read.parquet(f"{tables_small}/recall_records.parquet"))
    closed = features.where(F.col("duration").isNotNull()).withColumn(
        "held_out", models.is_held_out())
    train, test = closed.where(~F.col("held_out")), closed.where(F.col("held_out"))
    model = models.fit_termination_model(train)
    pred = models.predict_termination(model, test).join(
        test.select("recall_number", "duration"), "recall_number")
    median = train.approxQuantile("duration", [0.5], 0.0)[0]
    errors = pred.select(
        F.avg(F.abs(F.col("predicted_days") - F.col("duration"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("duration"))).alias("median")).first()
    assert errors["model"] <= 1.05 * errors["median"]


def _jaccard(a, b):
    return len(a & b) / len(a | b)
