"""A sentiment model learnt from star ratings, for reviews in any language.

Words and pairs of neighbouring words are hashed into a fixed number of features, so no vocabulary
is kept. A logistic regression over them is fitted by all executors together: each adds up the
gradient of its own reviews. The model is stored as a pipeline that later runs load to score new
reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions import normalize_text, text_tokens

FEATURES = 1 << 18
#: Ratings that count as unfavourable, at most, and as favourable, at least.
POOR, GOOD = 2, 4
#: Strong, as most features are rare: without it they would be learnt by heart.
REGULARISATION = 0.1
ROUNDS = 30


def text_features(tokens: Column) -> Column:
    """Tokens and pairs of neighbouring tokens."""
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, pairs)


def _with_features(reviews: DataFrame, text_col: str) -> DataFrame:
    tokens = reviews.withColumn("__tokens", text_tokens(normalize_text(text_col)))
    return tokens.withColumn("__terms", text_features(F.col("__tokens"))).drop("__tokens")


def fit_sentiment(reviews: DataFrame, text_col: str = "text", rating_col: str = "rating") -> PipelineModel:
    """Learn from the texts of clearly favourable and unfavourable reviews."""
    rating = F.col(rating_col)
    clear = reviews.where(F.col(text_col).isNotNull() & ((rating <= POOR) | (rating >= GOOD)))
    labelled = _with_features(clear.select(text_col, (rating >= GOOD).cast("double").alias("__label")), text_col)
    return Pipeline(stages=[
        HashingTF(inputCol="__terms", outputCol="__features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="__features", labelCol="__label", rawPredictionCol="__raw",
                           probabilityCol="__probability", predictionCol="__prediction",
                           regParam=REGULARISATION, maxIter=ROUNDS)]).fit(labelled)


def score_sentiment(model: PipelineModel, reviews: DataFrame, text_col: str = "text",
                    out_col: str = "model_score") -> DataFrame:
    """``reviews`` with ``out_col`` in [-1, 1], higher for more favourable text.

    The score depends on the text alone: the chance that a review with it is favourable rather
    than unfavourable, less the opposite. Null text has no features and gets what is usual
    among all reviews. Six decimals are kept; further ones depend on the order in which tasks end.
    """
    scored = model.transform(_with_features(reviews, text_col))
    return scored.withColumn(out_col, F.round(2 * vector_to_array("__probability")[1] - 1, 6)).select(
        *reviews.columns, out_col)
