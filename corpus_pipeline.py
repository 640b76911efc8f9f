"""From raw documents to training tokens: the stages of a corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adresponse.llm import byte_cnn, chunk_dedup, jaccard_join, pair_bpe, phrase_index
from adresponse.llm.jobs import tokenizer_file
from adresponse.llm.storage import written
from adresponse.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return byte_cnn.drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With each repeated passage in one document only."""
    return chunk_dedup.remove_repeats(docs, spans_column=None)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold passages of the benchmark."""
    return phrase_index.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return pair_bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's result is written
    to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
