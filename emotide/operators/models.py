"""Trainable models over annotated posts, built with Spark ML.

``train_text_classifier`` learns a multinomial logistic regression on
hashed TF-IDF features of the post text: tokenizing, hashing and the
gradient steps of the optimizer are all distributed Spark ML stages, and
the fitted pipeline is saved so scoring jobs can load it.

``calibrate`` fits an isotonic regression (Spark ML, parallel
pool-adjacent-violators) of "prediction was right" on the scorer's
confidence, turning a score into an estimated probability of being right.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}_#@]+"


def held_out(post_id_col: str = "post_id", folds: int = 5) -> F.Column:
    """The evaluation fold: posts whose id is divisible by ``folds``."""
    return F.pmod(F.col(post_id_col), F.lit(folds)) == 0


def classifier_pipeline(num_features: int = 1 << 16, reg: float = 0.05, max_iter: int = 60) -> Pipeline:
    """Text -> tokens -> hashed term counts -> TF-IDF -> multinomial logistic regression.

    The L2 strength was picked on a validation fold cut from training posts.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features",
                labelCol="label_index",
                family="multinomial",
                regParam=reg,
                elasticNetParam=0.0,
                maxIter=max_iter,
            ),
        ]
    )


def train_text_classifier(train: DataFrame, **params) -> PipelineModel:
    """Fit the text pipeline on rows with ``text`` and ``label``."""
    return classifier_pipeline(**params).fit(train.select("text", "label"))


def predict_labels(model: PipelineModel, rows: DataFrame, keep=("post_id",)) -> DataFrame:
    """Predicted label names for rows with ``text``."""
    indexer, *features_and_model = model.stages
    # The label indexer is only needed for training; rows to predict have no label.
    predictor = PipelineModel(stages=features_and_model)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = to_name.transform(predictor.transform(rows))
    return scored.select(*keep, F.col("predicted").alias("label"))


def score_with_saved_model(path: str, rows: DataFrame, keep=("post_id",)) -> DataFrame:
    """Predicted labels for rows with ``text``, by the classifier saved at ``path``."""
    return predict_labels(PipelineModel.load(path), rows, keep)


def calibrate(evaluated: DataFrame) -> IsotonicRegressionModel:
    """Isotonic fit of correctness (1/0) on score, over evaluated posts."""
    data = evaluated.select(
        F.col("score").alias("features_score"),
        (F.col("gold") == F.col("predicted")).cast("double").alias("correct"),
    )
    return IsotonicRegression(featuresCol="features_score", labelCol="correct", isotonic=True).fit(data)


def calibration_table(evaluated: DataFrame, model: IsotonicRegressionModel, bins: int = 10) -> DataFrame:
    """Per score bin: posts, mean score, observed accuracy and calibrated probability."""
    binned = evaluated.select(
        F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        F.col("score").alias("features_score"),
        (F.col("gold") == F.col("predicted")).cast("double").alias("correct"),
    )
    calibrated = model.transform(binned).withColumnRenamed("prediction", "calibrated")
    return (
        calibrated.groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("features_score").alias("mean_score"),
            F.avg("correct").alias("accuracy"),
            F.avg("calibrated").alias("calibrated"),
        )
        .select(
            (F.col("bin") / F.lit(bins)).alias("score_from"),
            ((F.col("bin") + 1) / F.lit(bins)).alias("score_to"),
            "posts",
            "mean_score",
            "accuracy",
            "calibrated",
        )
    )
