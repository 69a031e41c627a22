"""Learning a point's label from its features, checked on points not learned from.

The points (``svm_lines``) are dealt to folds by their features, so equal points
share a fold. Each fold is labelled by a multinomial logistic regression that was
fitted to the other folds; one more model, fitted to all points, is stored for new
ones. Fitting is distributed: each iteration is an aggregation over the points.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.clustering import svm_points
from quarry.runtime import output_path

FOLDS = 4
#: Keeps the coefficients finite where labels can be told apart without error.
REGULARISATION = 1e-4


def fit_labels(points: DataFrame) -> PipelineModel:
    """Learn ``label`` from ``features``; labels are names, of any number."""
    named = points.select(F.col("label").cast("string").alias("name"), array_to_vector("features").alias("vector"))
    names = StringIndexer(inputCol="name", outputCol="index", stringOrderType="alphabetAsc").fit(named)
    learner = LogisticRegression(featuresCol="vector", labelCol="index", predictionCol="found", regParam=REGULARISATION)
    # The indexer is left out: points to be labelled have no label.
    return Pipeline(stages=[learner, IndexToString(inputCol="found", outputCol="found_name", labels=names.labels)]).fit(names.transform(named))


def predict_labels(model: PipelineModel, points: DataFrame) -> DataFrame:
    """``points`` with ``predicted double``."""
    found = model.transform(points.withColumn("vector", array_to_vector("features")))
    return found.select(*points.columns, F.col("found_name").cast("double").alias("predicted"))


def in_folds(points: DataFrame) -> DataFrame:
    """``points`` with ``fold``, the same for equal features; null if all points have equal features.

    The smallest and the largest point open a fold each, so that there are always
    points outside a fold to learn from.
    """
    least, most = (points.agg(end("features")).scalar() for end in (F.min, F.max))
    own = F.col("features")
    fold = F.when(least == most, None).when(own == least, 0).when(own == most, 1).otherwise(F.pmod(F.xxhash64(own), F.lit(FOLDS)))
    return points.withColumn("fold", fold.cast("int"))


def cross_predicted(points: DataFrame) -> DataFrame:
    """``line_id, label, predicted``: each point's label as learned from points with other features.

    ``predicted`` is null if all points have equal features.
    """
    dealt = in_folds(points).persist(StorageLevel.MEMORY_AND_DISK)
    out = dealt.where("fold is null").withColumn("predicted", F.lit(None).cast("double"))
    for fold in [r.fold for r in dealt.select("fold").dropna().distinct().sort("fold").collect()]:
        model = fit_labels(dealt.where(F.col("fold") != fold))
        out = out.union(predict_labels(model, dealt.where(F.col("fold") == fold)))
    return out.select("line_id", "label", "predicted")


def label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of all valid points as predicted from the others: ``line_id, label, predicted``.

    A model learned from all points is stored in the output folder, under ``label-model``.
    """
    points = svm_points(spark, data_dir).rows
    if not points.isEmpty():
        fit_labels(points).save(output_path(spark, "label-model"))
    return cross_predicted(points)
