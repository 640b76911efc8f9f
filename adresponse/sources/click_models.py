"""Fitted click models as tables: the weights, and the user index of the fit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from adresponse.operators.logistic import coefficient_rows
from adresponse.operators.scoring import Terms, load_model
from adresponse.sources.sinks import write_table

MODEL_ID = 1


def write_users(index: DataFrame, folder: str) -> DataFrame:
    """Save the user index that a model is fitted with; returns the saved one."""
    write_table(index, f"{folder}/users")
    return index.sparkSession.read.parquet(f"{folder}/users")


def write_weights(spark: SparkSession, model: LogisticRegressionModel, folder: str) -> None:
    """Save the intercept and coefficients in the form of the fixed models."""
    rows = [(MODEL_ID, *row) for row in coefficient_rows(model)]
    write_table(spark.createDataFrame(rows, "model_id int, position int, term string, weight double"),
                f"{folder}/weights")


def read_click_model(spark: SparkSession, folder: str) -> tuple[Terms, DataFrame]:
    """The (term, weight) pairs and the user index of a saved model."""
    return load_model(spark.read.parquet(f"{folder}/weights"), MODEL_ID), spark.read.parquet(f"{folder}/users")
