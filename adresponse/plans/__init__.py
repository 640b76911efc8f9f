"""End-to-end jobs over a data folder.

Every job takes ``(spark, data_dir)`` (plus optional parameters and an
``output_dir`` for jobs that write tables) and returns a DataFrame. A data
folder holds the Parquet tables ``impressions``, ``impression_json``,
``interest_keywords`` and ``score_models``.
"""
