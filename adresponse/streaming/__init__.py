"""Structured Streaming jobs over landing folders of impression files.

Append-only results (typed landed lines, scores, quarantines) go to Spark's
Parquet file sink, which is exactly-once through its checkpoint and commit
log. Keyed results (latest version per impression, hourly counts) come from a
streaming aggregation in update mode; each micro-batch writes the new state of
the keys it touched under its batch id, overwriting that batch's folder, so a
replayed batch cannot duplicate anything. Readers take the newest version
of each key.
"""
