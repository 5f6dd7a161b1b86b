"""Click propensity: learn the chance that an impression is clicked, then
score users.

Training rows are effective impressions and clicks (``requestmode`` 2 or 3,
``iseffective`` = 1); the label is 1 for a click. Features are the app
(name resolved through the dictionary), province, device type, operating
system and network, plus the row's keyword and location tags, hashed into a
fixed-width sparse vector (``FeatureHasher``), so the model's size does not
grow with the vocabulary. A logistic regression is fitted with Spark ML's
distributed optimizer; scoring is a narrow map. A user's score is the mean
predicted click probability over the user's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.ids import primary_user_id
from adlens.functions.text import is_blank
from adlens.operators.tagging import stop_word_keys, with_dictionary_name
from adlens.plans.apps import tagging_dictionary
from adlens.sources.tables import read_ad_log, read_table

CATEGORICAL = ["app", "provincename", "devicetype", "client", "networkmannername"]
# Width of each hashed feature group (categoricals, tag words).
NUM_FEATURES = 1 << 16
# Stop words a model may hold.
MOST_STOP_WORDS = 1_000_000


def impression_rows(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Feature rows of effective impressions and clicks with ``label``."""
    shown = events.where(F.col("requestmode").isin(2, 3) & (F.col("iseffective") == 1))
    ev = with_dictionary_name(shown, dictionary)
    app = F.when(is_blank("appname"), F.coalesce(F.col("dict_appname"), F.lit("unknown"))).otherwise(F.col("appname"))
    words = F.transform(T.keyword_candidates(), lambda w: F.concat(F.lit("K"), w))
    place = F.transform(T.tags_location(), lambda t: t["tag"])
    return ev.select(
        primary_user_id().alias("user_id"),
        app.alias("app"),
        F.coalesce(F.col("provincename"), F.lit("")).alias("provincename"),
        F.col("devicetype").cast("string").alias("devicetype"),
        F.col("client").cast("string").alias("client"),
        F.coalesce(F.col("networkmannername"), F.lit("")).alias("networkmannername"),
        F.concat(words, place).alias("tag_words"),
        (F.col("requestmode") == 3).cast("double").alias("label"),
    )


def stop_word_list(stop_words: DataFrame, most: int = MOST_STOP_WORDS) -> list[str]:
    """The distinct stop words, which become part of the model. Raises beyond
    ``most`` words rather than leaving any out."""
    words = [r["kw"] for r in stop_word_keys(stop_words).limit(most + 1).collect()]
    if len(words) > most:
        raise ValueError(f"a click model holds at most {most} stop words")
    return words


def click_pipeline(stop_words: Sequence[str] = (), reg_param: float = 0.01, max_iter: int = 30, num_features: int = NUM_FEATURES) -> Pipeline:
    """Drop stop words, hash the categorical columns and the tag words, assemble
    them and fit a logistic regression."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="cat_features", numFeatures=num_features,
                           categoricalCols=["devicetype", "client"])
    remover = StopWordsRemover(inputCol="tag_words", outputCol="kept_words", stopWords=[f"K{w}" for w in stop_words], caseSensitive=True)
    words = HashingTF(inputCol="kept_words", outputCol="tag_features", numFeatures=num_features, binary=True)
    assemble = VectorAssembler(inputCols=["cat_features", "tag_features"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, remover, words, assemble, lr])


def fit_click_model(rows: DataFrame, stop_words: Sequence[str] = (), reg_param: float = 0.01, max_iter: int = 30,
                    num_features: int = NUM_FEATURES) -> PipelineModel:
    return click_pipeline(stop_words, reg_param, max_iter, num_features).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p_click``, the predicted chance that an impression is clicked.

    Clicks and impressions are separate rows, so the model's probability is
    clicks / (clicks + impressions); its odds are clicks per impression.
    """
    share = vector_to_array("probability")[1]
    return model.transform(rows).withColumn("p_click", F.least(share / (1 - share), F.lit(1.0)))


def user_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``user_id, rows, p_click``: mean predicted probability per user."""
    scored = score(model, rows.where(F.col("user_id").isNotNull()))
    return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.avg("p_click").alias("p_click"))


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the click model on the whole log and score every user."""
    rows = impression_rows(read_ad_log(spark, tables_dir), tagging_dictionary(spark, tables_dir))
    model = fit_click_model(rows, stop_word_list(read_table(spark, tables_dir, "stop_words")))
    return user_scores(model, rows)
