"""Learned models over current recalls, built with Spark ML pipelines.

Training and scoring run on executors; only fitted model parameters (a
hashed feature space of fixed size) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import location_pieces
from recallkit.operators.reports import current_view
from recallkit.schema import STANDARD_CLASSES

TEXT_FEATURES = 1 << 12


def recall_serial(column: str = "recall_number"):
    """The number between the two dashes of a recall number (``F-0001371-2015`` -> 1371)."""
    digits = F.regexp_extract(F.col(column), r"^[^-]*-([0-9]+)-", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)"))


def is_held_out(column: str = "recall_number", modulus: int = 5):
    """Test-set membership: the recall number's serial is divisible by ``modulus``."""
    return F.coalesce(recall_serial(column) % modulus == 0, F.lit(False))


def _text_stages(column: str, prefix: str) -> list:
    return [
        RegexTokenizer(inputCol=column, outputCol=f"{prefix}_tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol=f"{prefix}_tokens", outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES),
    ]


def labelled_recalls(records: DataFrame) -> DataFrame:
    """Current recalls with a standard classification and their text, marked train or test."""
    cur = current_view(records, ["classification", "reason_for_recall", "product_description"])
    return cur.where(F.col("classification").isin(*STANDARD_CLASSES)).select(
        "recall_number", "classification",
        F.coalesce("reason_for_recall", F.lit("")).alias("reason"),
        F.coalesce("product_description", F.lit("")).alias("description"),
        is_held_out().alias("held_out"))


def classification_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Hashed word counts of reason and description -> multinomial naive Bayes.

    Naive Bayes fits in one aggregation pass over the training rows (per
    class feature sums), so training cost grows linearly with the data and
    needs no iterations.
    """
    indexer = StringIndexer(inputCol="classification", outputCol="label", handleInvalid="skip")
    stages = [indexer, *_text_stages("reason", "reason"), *_text_stages("description", "desc"),
              VectorAssembler(inputCols=["reason_tf", "desc_tf"], outputCol="features"),
              NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                         smoothing=smoothing)]
    return Pipeline(stages=stages)


def fit_classification_model(labelled: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the training rows of :func:`labelled_recalls` only; save when a path is given."""
    train = labelled.where(~F.col("held_out"))
    model = classification_pipeline().fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def predict_classification(model: PipelineModel, recalls: DataFrame) -> DataFrame:
    """Predicted class label for each recall (recall_number, actual, predicted)."""
    labels = model.stages[0].labels
    scored = model.transform(recalls)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select(
        "recall_number", F.col("classification").alias("actual"), "predicted")


def termination_features(records: DataFrame) -> DataFrame:
    """Current recalls with the inputs of the termination-time model.

    ``duration`` is set for closed recalls (both dates valid, not reversed);
    ``is_open`` marks recalls without a valid termination, and ``seen`` how many
    days those were known to be open when their latest version landed.
    """
    cur = current_view(records, ["classification", "reason_for_recall", "recalling_firm",
                                 "distribution_pattern", "recall_initiation_date",
                                 "termination_date"])
    pieces = F.filter(F.transform(location_pieces("distribution_pattern"), lambda p: F.lower(p)),
                      lambda p: p != "")
    days = F.datediff("termination_date", "recall_initiation_date")
    is_open = F.col("termination_date").isNull()
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    seen = F.greatest(F.datediff(landed, "recall_initiation_date"), F.lit(0))
    return cur.where(F.col("recall_initiation_date").isNotNull()).select(
        "recall_number", "recalling_firm", "recall_initiation_date",
        F.coalesce("classification", F.lit("(none)")).alias("class_label"),
        F.coalesce("reason_for_recall", F.lit("")).alias("reason"),
        F.coalesce("recalling_firm", F.lit("(none)")).alias("firm"),
        F.coalesce(F.size(F.array_distinct(pieces)), F.lit(0)).cast("double").alias("breadth"),
        F.coalesce(F.lower("distribution_pattern").contains("nationwide"), F.lit(False))
        .cast("double").alias("nationwide"),
        is_open.alias("is_open"), F.when(is_open, seen).otherwise(0).alias("seen"),
        F.when(~is_open & (days >= 0), days).alias("duration"),
    )


def termination_pipeline(max_iter: int = 40) -> Pipeline:
    """Class one-hot, hashed reason words and firm, breadth -> Weibull survival regression."""
    stages = [
        StringIndexer(inputCol="class_label", outputCol="class_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["class_index"], outputCols=["class_vec"], handleInvalid="keep"),
        RegexTokenizer(inputCol="reason", outputCol="reason_tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="reason_tokens", outputCol="reason_tf", numFeatures=64, binary=True),
        FeatureHasher(inputCols=["firm"], outputCol="firm_vec", numFeatures=64),
        VectorAssembler(inputCols=["class_vec", "reason_tf", "firm_vec", "breadth", "nationwide"],
                        outputCol="features"),
        AFTSurvivalRegression(featuresCol="features", labelCol="days", censorCol="ended", maxIter=max_iter),
    ]
    return Pipeline(stages=stages)


def fit_termination_model(features: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on closed recalls and on how long open ones have lasted so far; save when a path is given.

    Leaving the open ones out would favour recalls that ended soon.
    """
    lasted = features.where(F.col("duration").isNotNull() | F.col("is_open")).withColumns({
        "days": F.greatest(F.coalesce("duration", "seen").cast("double"), F.lit(0.5)),
        "ended": F.col("duration").isNotNull().cast("double")})
    model = termination_pipeline().fit(lasted)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def predict_termination(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Median days to terminate, given how long a recall has been open, and the implied date.

    The prediction is never earlier than the day a recall was last seen open.
    """
    scale = model.stages[-1].scale
    # A Weibull time T survives t days with chance exp(-(t / prediction) ** (1 / scale)).
    so_far = F.pow(F.col("seen") / F.col("prediction"), F.lit(1 / scale))
    median = F.col("prediction") * F.pow(so_far + math.log(2), F.lit(scale))
    days = F.greatest(F.ceil(median), F.col("seen")).cast("int")
    return model.transform(features).select(
        "recall_number", "recalling_firm", F.col("class_label").alias("classification"),
        "recall_initiation_date", days.alias("predicted_days"),
        F.date_add("recall_initiation_date", days).alias("predicted_termination_date"))
