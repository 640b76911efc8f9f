"""Corpus jobs over a data folder with ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.llm import (byte_cnn, chunk_dedup, digest_index, jaccard_join, lattice_neighbours, license_scan, pair_bpe,
                            phrase_index, token_links, token_table, warc)
from adresponse.session import output_path
from adresponse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id
    also has."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return chunk_dedup.remove_repeats(documents)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and number of links."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def token_table_checksums(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Write the documents as token ids, read the table back and return the
    place, length and checksum of each."""
    path = output_path(spark, output_dir, "tokens")
    token_table.write_token_table(read_table(spark, data_dir, "documents"), path,
                                  tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return token_table.with_checksums(token_table.read_token_table(spark, path))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    encoded = pair_bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return pair_bpe.decode(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), " "), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the pages to WARC archives, give every record its own gzip member,
    and describe each page from the archives."""
    folder = output_path(spark, output_dir, "archives")
    archives = warc.write_archives(warc.with_revisits(read_table(spark, data_dir, "pages")), folder)
    return warc.archived_pages(warc.read_members(warc.normalise(archives, folder), folder))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in items of the benchmark."""
    found = phrase_index.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's component of near duplicates and number of links."""
    return lattice_neighbours.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements in the documents."""
    return license_scan.license_statements(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, from labels outside the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    network = byte_cnn.fit_quality(documents, read_table(spark, data_dir, "labels"))
    return byte_cnn.score_quality(documents, network).select(
        "doc_id", byte_cnn.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    return token_links.token_links(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"),
                                   model or tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of equal texts stays. The half with the higher ids counts
    as a new delivery and is looked up in an index of the other half."""
    rows = digest_index.text_digests(read_table(spark, data_dir, "documents"))
    middle = rows.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).alias("middle")).scalar()
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return digest_index.exact_duplicates(rows.where(earlier), rows.where(~earlier)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
