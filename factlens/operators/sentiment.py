"""News sentiment model: learn labels from labelled items, label the rest.

A Spark ML pipeline (tokenise title and text, hashed term frequencies, IDF,
multinomial logistic regression) trained on distinct labelled articles. All
stages are distributed; the model is a few vectors held by the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("Positive", "Negative", "Neutral")


def _documents(news: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("title"), F.coalesce(F.col("text"), F.lit("")))
    return news.withColumn("_doc", text)


def labelled_articles(news: DataFrame) -> DataFrame:
    """One row per (symbol, news_url) with a known label: the training frame."""
    labelled = news.where(F.col("sentiment").isin(*LABELS))
    return labelled.dropDuplicates(["symbol", "news_url"])


def fit_sentiment(train: DataFrame, num_features: int = 1 << 18, reg: float = 0.01,
                  max_iter: int = 50) -> PipelineModel:
    """Fit the tokenise / hash / IDF / logistic-regression pipeline."""
    stages = [
        StringIndexer(inputCol="sentiment", outputCol="_label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="_doc", outputCol="_tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           family="multinomial", regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(_documents(train))


def predict_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` and its probability to news rows."""
    labels = model.stages[0].labels
    scored = model.transform(_documents(rows))
    named = IndexToString(inputCol="_pred", outputCol="predicted_sentiment", labels=labels).transform(scored)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return named.select(*rows.columns, "predicted_sentiment", prob.alias("confidence"))


def label_missing(news: DataFrame, **fit_args) -> DataFrame:
    """Items with NULL sentiment, labelled by a model fitted on the labelled items."""
    model = fit_sentiment(labelled_articles(news), **fit_args)
    missing = news.where(F.col("sentiment").isNull()).dropDuplicates(["fetch_id", "position"])
    return predict_sentiment(model, missing).select(
        "symbol", "fetch_id", "position", "news_url", "predicted_sentiment", "confidence")
