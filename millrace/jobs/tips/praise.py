"""Train and apply a text classifier that predicts whether a tip receives compliments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from millrace.jobs.tips.records import select_tips
from millrace.session import cached
from millrace.sources.topics import POSITION

NUM_HASH_FEATURES = 2**16
ITERATIONS = 15


def train(records: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression on tips with non-null text and compliment count.

    Feature hashing avoids building a vocabulary and keeps the model size fixed. Feature vectors
    are normalized to unit length so that long texts carry no more weight than short ones.
    """
    tips = select_tips(records, "text", "compliment_count").dropna()
    labelled = tips.select(
        _words(), (col("compliment_count") > 0).cast("double").alias("label")
    )
    # Add one empty example per class so the model is well defined even if a class is missing.
    pseudo_examples = records.sparkSession.range(2, numPartitions=1).select(
        array(), "id"
    )
    feature_stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
    ]
    featurized = PipelineModel(feature_stages).transform(
        labelled.union(pseudo_examples)
    )
    with cached(featurized.select("features", "label")) as training_data:
        # Equivalent to a standard normal prior on each weight, which weakens as the data grows.
        l2_penalty = 1 / training_data.count()
        estimator = LogisticRegression(
            maxIter=ITERATIONS, regParam=l2_penalty, standardization=False
        )
        PipelineModel([*feature_stages, estimator.fit(training_data)]).save(model_path)


def score(records: DataFrame, model_path: str) -> DataFrame:
    """Predict each record's compliment probability with the saved model; null if text is null."""
    tips = select_tips(records, *POSITION, "text").select("*", _words())
    probability = when(col("text").isNotNull(), vector_to_array(col("probability"))[1])
    predictions = PipelineModel.load(model_path).transform(tips)
    return predictions.select(*POSITION, probability.alias("probability"))


def _words() -> Column:
    text = lower(coalesce("text", lit("")))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")
