"""Penalized logistic regression with Spark MLlib.

The model of the click program: binomial family, L2 penalty on standardized
features, intercept, a fixed iteration budget. MLlib's optimizer aggregates
gradients across the cluster; features arrive as ``array<double>`` and are
turned into ML vectors on the JVM side.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.constants import MODEL_FEATURES


def fit_logistic(df: DataFrame, features_col: str = "features", label_col: str = "label",
                 max_iter: int = 10, reg_param: float = 0.01, tol: float = 1e-6,
                 threshold: float = 0.5) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol="_vec", labelCol=label_col, maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=0.0, tol=tol, threshold=threshold,
                            family="binomial", standardization=True, fitIntercept=True)
    return lr.fit(df.select(array_to_vector(features_col).alias("_vec"), F.col(label_col)))


def score_with(model: LogisticRegressionModel, df: DataFrame, features_col: str = "features") -> DataFrame:
    """``df`` plus ``probability`` of a click and MLlib's ``prediction``
    (1.0 when the probability is above the threshold)."""
    scored = model.transform(df.withColumn("_vec", array_to_vector(features_col)))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "_vec", "rawPrediction")


COEFFICIENT_SCHEMA = T.StructType([T.StructField("position", T.IntegerType()),
                                   T.StructField("term", T.StringType()),
                                   T.StructField("estimate", T.DoubleType())])


def coefficient_rows(model: LogisticRegressionModel, names: list[str] = MODEL_FEATURES) -> list[tuple]:
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(i + 1, n, float(w)) for i, (n, w) in enumerate(zip(names, model.coefficients.toArray()))]
    return rows
