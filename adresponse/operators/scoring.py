"""Scoring with fixed logistic models.

A model has a weight for each of its features. One model is compiled into a
column expression; a whole table of models is read as one value. Either way
scoring is a projection: no join against the model table and no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.constants import MODEL_FEATURES

Terms = list[tuple[str, float]]


def load_models(score_models: DataFrame, features: list[str]) -> Column:
    """All models as one value, read as a scalar subquery: an array of
    (model_id, terms), each model's (position, place, weight) in order. ``place``
    counts the intercept as 1 and ``features`` from 2. A term that is none of
    them fails the job."""
    place = F.array_position(F.array(*map(F.lit, ["intercept", *features])), F.col("term")).cast("int")
    unknown = F.raise_error(F.concat(F.lit("no feature for the model term "), F.col("term"))).cast("int")
    term = F.struct("position", F.when(place > 0, place).otherwise(unknown).alias("place"), F.col("weight").cast("double").alias("weight"))
    models = score_models.groupBy(F.col("model_id").cast("int").alias("model_id")).agg(
        F.array_sort(F.collect_set(term)).alias("terms"))
    return models.agg(F.collect_list(F.struct("model_id", "terms"))).scalar()


def load_model(score_models: DataFrame, model_id: int) -> Terms:
    """One model's (term, weight) pairs in position order: at most one pair
    for each feature, and the intercept."""
    terms = (score_models.where(F.col("model_id") == model_id).select("position", "term", "weight")
             .distinct().orderBy("position").collect())
    if not terms:
        raise ValueError(f"model {model_id} not found")
    return [(t["term"], float(t["weight"])) for t in terms]


def model_margins(df: DataFrame, models: Column, features: list[str]) -> DataFrame:
    """Each row of ``df`` once for each of ``load_models``' models, with
    ``model_id`` and the row's ``margin``, added in term order. ``features`` are
    those that the models were loaded for."""
    def of_row(row: Column) -> Column:
        return F.transform("_models", lambda m: F.struct(
            m["model_id"].alias("model_id"),
            F.aggregate(m["terms"], F.lit(0.0), lambda s, t: s + t["weight"] * F.get(row, t["place"] - 1)).alias("margin")))

    # the array of one array builds it once for all models
    values = F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features])
    found = F.get(F.transform(F.array(values), of_row), 0)
    # An inner generator would also filter on the margins, below their computation,
    # and so compute them and the features many times for each row.
    fanned = df.withColumn("_models", models).select(*df.columns, F.explode_outer(found).alias("_of"))
    return fanned.where("_of IS NOT NULL").select(*df.columns, "_of.model_id", "_of.margin")


def margin_column(terms: Terms, value=None) -> Column:
    """intercept + sum(weight * value(term)), added in term order in double
    precision. ``value`` maps a term to its column (default: the column of
    that name)."""
    value = value or (lambda name: F.col(name))
    margin = F.lit(0.0)
    for term, weight in terms:
        if term == "intercept":
            margin = margin + F.lit(float(weight))
        else:
            margin = margin + F.lit(float(weight)) * value(term).cast("double")
    return margin


def vector_value(features_col: str = "features", names: list[str] = MODEL_FEATURES):
    """Term lookup into an ``array<double>`` feature vector."""
    pos = {n: i for i, n in enumerate(names)}

    def value(term: str) -> Column:
        if term not in pos:
            raise ValueError(f"term {term} is not in the feature vector")
        return F.get(F.col(features_col), pos[term])
    return value


def model_terms_present(terms: Terms) -> list[str]:
    return [t for t, _ in terms if t != "intercept"]


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
