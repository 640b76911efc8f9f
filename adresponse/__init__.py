"""adresponse: ad-response modelling on Apache Spark.

Reads impression logs, cleans and deduplicates them, encodes device, placement,
publisher, user and interest fields as model features, fits and applies
logistic models and reports evaluation and inference results as DataFrames.

Layout:

* ``sources``    reading impression tables and landed JSON lines, writing sinks
* ``functions``  column expressions: feature encoders, interest flags, keyed
                 random draws, and scalar tail probabilities
* ``operators``  DataFrame operators: validation, sampling, ranking, feature
                 tables, scoring, evaluation, GLM inference, profiling
* ``plans``      end-to-end jobs over a data folder (one per report or table)
* ``streaming``  Structured Streaming versions of ingest, dedupe and scoring
"""

__version__ = "0.1.0"
