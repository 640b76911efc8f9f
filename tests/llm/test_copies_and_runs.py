"""Exact copies and periodic stretches against brute force."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from adresponse.llm import digest_index, periodic_runs

DOCS = "doc_id long, text string, digest string, runs int"  # the last two clash with names that the operators use


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)


def test_each_group_of_equal_texts_keeps_one_row(spark):
    rng = random.Random(5)
    words = ["a b", "a  b", "a\n\tb", "a b ", "É", None, "", " ", "a b"]
    rows = [(i, rng.choice([*words, f"text {rng.randint(0, 300)}"])) for i in range(900)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (None, "a b"), (None, "alone"), (None, "alone"), (901, "long " * 100_000)]
    digests = digest_index.text_digests(docs(spark, rows))
    early = F.coalesce(F.col("doc_id") < 450, F.lit(False))

    def normal(text):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()

    groups = {}
    for i, t in rows:
        groups.setdefault(normal(t), []).append(i)
    for before, after in ((early, ~early), (F.lit(True), F.lit(False)), (F.lit(False), F.lit(True))):
        out = digest_index.exact_duplicates(digests.where(before), digests.where(after)).collect()
        assert sorted((r.doc_id is None, r.doc_id, bytes(r.digest)) for r in out if r.doc_id is not None) == sorted(
            (False, i, normal(t)) for i, t in rows if i is not None)
        assert len(out) == len(rows)
        kept = [bytes(r.digest) for r in out if r.kept]
        assert sorted(kept) == sorted(groups)
        for r in out:
            group = groups[bytes(r.digest)]
            assert (r.keep_id, r.group_size) == (min((i for i in group if i is not None), default=None), len(group))
    assert digest_index.exact_duplicates(digests.limit(0), digests.limit(0)).count() == 0


def test_perfect_hash_gives_each_digest_its_slot():
    words = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    sizes, bits = digest_index.perfect_hash(words)
    assert sorted(digest_index.slots(words, sizes, bits).tolist()) == list(range(5000))
    assert digest_index.slots(words, *digest_index.perfect_hash(words[:0])).tolist() == [-1] * 5000


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def patterned(rng):
    """Stretches of repeated word groups, cut anywhere, behind each other."""
    words = []
    for _ in range(rng.randint(0, 5)):
        base = [f"w{rng.randint(0, rng.choice([1, 3, 30]))}" for _ in range(rng.randint(1, 14))]
        words += (base * 12)[:rng.randint(1, 90)]
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [rng.choice([" ", "\n", " \t "]).join(patterned(rng)) for _ in range(400)]
    texts += [None, "", " \x0b ", "a", "É x " * 30, "same " * 50_000, texts[0], texts[0]]
    out = {r.doc_id: r for r in periodic_runs.periodic_runs(docs(spark, enumerate(texts))).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs(spark, enumerate(texts)))).collect()}
    assert len(out) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in out[i].runs] == runs and out[i].n_words == len(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert out[i].collapsed == collapsed
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        d = digests[i]
        assert (d.start, d.length, d.period) == (best or (None,) * 3)
        assert d.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert (d.n_runs, d.collapsed_sha256) == (len(runs), hashlib.sha256(collapsed.encode()).hexdigest())
    assert periodic_runs.periodic_runs(docs(spark, [])).count() == 0
