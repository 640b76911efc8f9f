"""Random forests with Spark MLlib, as an alternative to the logistic model."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_forest(df: DataFrame, features_col: str = "features", label_col: str = "label", trees: int = 10,
               seed: int = 17) -> RandomForestClassificationModel:
    """``trees`` classification trees over a numeric feature array and a 0/1
    label. Apply it with ``operators.logistic.score_with``."""
    forest = RandomForestClassifier(featuresCol="_vec", labelCol=label_col, numTrees=trees, seed=seed)
    return forest.fit(df.select(array_to_vector(features_col).alias("_vec"), F.col(label_col)))
