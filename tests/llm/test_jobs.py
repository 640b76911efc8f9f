"""Whole corpus jobs over small data folders: their digests, checksums and
places against plain Python, and their results for empty tables."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from adresponse.llm import jobs
from tests.llm.test_texts import ODD, brute_overlap, library

SCHEMAS = {
    # Columns behind the text have names that the jobs also use for results.
    "documents": "doc_id long, text string, lang string, ids string, start int, n_words string, items int, score string, digest int, kept string, part int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, n_hit int",
    "pages": "page_id long, url string, html string, payload string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [jobs.remove_repeated_passages, jobs.near_duplicate_documents, jobs.token_table_checksums, jobs.encode_and_decode,
        jobs.archive_pages, jobs.benchmark_overlaps, jobs.near_duplicate_embeddings, jobs.document_licenses,
        jobs.document_quality, jobs.aligned_tokens, jobs.exact_copies]
# Made-up texts: odd ones, and a passage that the benchmark below holds too.
PASSAGE = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
TEXTS = [*ODD, PASSAGE.upper() + " and more", "two  spaces", " two spaces", "two\tspaces"]
# Made-up pages around the size from which equal payloads are stored once.
PAGES = ["x" * 1000, "x" * 999, "é" * 500, None, "", "x" * 1000, "x" * 999, "é" * 500, "x" * 1000]


def data_folder(spark, path, **tables):
    for name, schema in SCHEMAS.items():
        width = schema.count(",") + 1
        rows = [(*r, *[None] * (width - len(r))) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return data_folder(spark, tmp_path_factory.mktemp("texts"), documents=[(3 * i, t) for i, t in enumerate(TEXTS)],
                       benchmark=[(1, PASSAGE), (2, "two spaces"), (10, "spaces"), (3, None), (4, "!")],
                       pages=[(i, f"http://example.org/{i}", h) for i, h in enumerate(PAGES)])


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return data_folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_checksums_of_the_token_table(spark, folder):
    tokenizer, start = library("byte_bpe_50k.json"), 0
    rows = sorted(jobs.token_table_checksums(spark, folder).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(TEXTS)
    for r, text in zip(rows, TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_digests_of_ids_and_decoded_texts(spark, folder):
    tokenizer = library("word_bpe_49k.json")
    rows = {r.doc_id // 3: r for r in jobs.encode_and_decode(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_benchmark_items_in_documents(spark, folder):
    items = [(1, PASSAGE), (2, "two spaces"), (10, "spaces")]
    rows = {r.doc_id // 3: r for r in jobs.benchmark_overlaps(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n, hit, found = brute_overlap(text, items, 13)
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].items_sha256, rows[i].contaminated) == (
            n, hit, len(found), sha256(",".join(found)), hit > 0 and 20 * hit >= n)


def test_pages_read_back_from_archives(spark, folder):
    payloads = [(h or "").encode() for h in PAGES]
    rows = {r.page_id: r for r in jobs.archive_pages(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for i, payload in enumerate(payloads):
        last = max(k for k, p in enumerate(payloads) if p == payload)
        kind = ("revisit", last) if len(payload) >= 1000 and last != i else ("response", None)
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to) == (
            len(payload), hashlib.sha1(payload).hexdigest(), *kind)


def test_rows_of_equal_texts(spark, folder):
    texts = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    rows = {r.doc_id // 3: r for r in jobs.exact_copies(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(texts):
        first = texts.index(text)
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == (
            3 * first, texts.count(text), first == i, sha256(text))
