"""Suggesting a hazard category from a report's description.

Reports whose category is exactly one of the six standard values train a
multinomial naive Bayes model over hashed TF-IDF word features of the whole
description.  Training is two aggregations over the training rows (document
frequencies, then per-class term sums), so it scales with the cluster and
never gathers the text in one place; scoring is a map over every report.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

# The six standard hazard categories offered by the report form.
STANDARD_CATEGORIES = ("physical", "chemical", "biological", "mechanical", "ergonomical",
                       "electrical")
NUM_FEATURES = 1 << 18


def training_rows(obs: DataFrame) -> DataFrame:
    """Reports with a standard category and a description."""
    return obs.where(F.col("category").isin(*STANDARD_CATEGORIES)
                     & F.col("description").isNotNull())


def fit_category_model(train: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit tokeniser, hashed term counts, IDF, label index and naive Bayes on ``train``."""
    stages = [
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="description", outputCol="_words", pattern="[^\\p{L}\\p{N}]+",
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=smoothing),
    ]
    return Pipeline(stages=stages).fit(train.select("category", "description"))


def suggest_categories(model: PipelineModel, obs: DataFrame, *kept: str) -> DataFrame:
    """Per report: ``kept`` columns, id, stored category, suggested category and the confidence."""
    labels = model.stages[0].labels
    scored = model.transform(obs.select(*kept, "id", "category",
                                        F.coalesce("description", F.lit("")).alias("description")))
    to_name = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=labels)
    return to_name.transform(scored).select(
        *kept, "id", "category", "suggested_category",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def predict_observation_category(reviewed: DataFrame, obs: DataFrame, learn_until: str) -> DataFrame:
    """Learn from reports reviewed before ``learn_until``; suggest a category for all others.

    Returns (source, id, suggested_category): 'reviewed' rows are the later
    reviewed reports, 'stored' rows the hazard reports.
    """
    reviewed = reviewed.withColumnRenamed("report_id", "id")
    split = F.lit(learn_until).cast("timestamp_ntz")
    model = fit_category_model(training_rows(reviewed.where(F.col("timestamp") < split)))
    columns = ["id", "category", "description"]
    rows = (reviewed.where(F.col("timestamp") >= split).select(F.lit("reviewed").alias("source"), *columns)
            .unionByName(obs.select(F.lit("stored").alias("source"), *columns)))
    return suggest_categories(model, rows, "source").select("source", "id", "suggested_category")


def held_out_accuracy(obs: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a random held-out share of the standard-category reports."""
    train, test = training_rows(obs).randomSplit([1 - fraction, fraction], seed)
    model = fit_category_model(train)
    scored = suggest_categories(model, test)
    row = scored.agg(F.avg((F.col("category") == F.col("suggested_category")).cast("double"))).first()
    return float(row[0] or 0.0)
