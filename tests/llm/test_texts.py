"""Text operators against the tokenizer library, brute force and round trips."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from adresponse.llm import byte_cnn, chunk_dedup, jobs, license_scan, pair_bpe, phrase_index, token_table, warc

DOCS = "doc_id long, text string, lang string"
# Made-up texts with unusual characters and spacing.
ODD = [None, "", " ", "  two  spaces ", "a\n b", " lead", "trail ", "ÀÉ’s İstanbul ΟΔΟΣ", "it's we're", "<|endoftext|>x <|startoftext|>",
       "aaaa" * 50, "\t\x1c\x85 x", "你好 世界🙂", "½ ² Ⅷ 12", "word " * 3000, "word " * 3000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)


def library(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_pair_encoding_equals_library(spark):
    path, tokenizer = jobs.tokenizer_file("word_bpe_49k.json"), library("word_bpe_49k.json")
    for r in pair_bpe.decode(pair_bpe.encode(docs(spark, ODD), path), path).collect():
        ids = tokenizer.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_table_round_trip(spark, tmp_path):
    table, tokenizer = str(tmp_path / "tokens"), library("byte_bpe_50k.json")
    token_table.write_token_table(docs(spark, ODD).orderBy("text"), table, jobs.tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_table.read_token_table(spark, table).collect(), key=lambda r: r.doc_id)
    sums = {r.doc_id: r.ids_crc32 for r in token_table.with_checksums(token_table.read_token_table(spark, table)).collect()}
    start = 0
    for r, text in zip(rows, ODD, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.ids, r.start, r.n_tokens) == (ids, start, len(ids))
        assert sums[r.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    plan = token_table.read_token_table(spark, table).where("doc_id = 3").select("n_tokens")._jdf.queryExecution().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ids" not in scan.split("ReadSchema")[1] and "doc_id" in scan.split("PushedFilters")[1]


def brute_overlap(text, items, size):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for k in range(max(1, len(w) - size + 1)) if w else ():
            part = w[k:k + size]
            for a in range(len(own) - len(part) + 1):
                if own[a:a + len(part)] == part:
                    hit.update(range(a, a + len(part)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "É", "c9", "the"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 12)))) for i in range(40)] + [(41, None), (5, "a B"), (None, "b")]
    texts = [" - ".join(rng.choice(vocabulary).upper() for _ in range(rng.randint(0, 60))) for _ in range(60)] + [None, "", "\n!"]
    rows = phrase_index.overlaps(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), size=5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = brute_overlap(texts[r.doc_id], [i for i in items if i[0] is not None], 5)
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (n, hit, found, hit > 0 and 20 * hit >= n)
    assert phrase_index.overlaps(docs(spark, []), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_rows_that_share_an_id_keep_their_own_hits(spark):
    rows = [(1, "a b c d x y z"), (1, "x y z"), (2, None)]
    items = spark.createDataFrame([(i, f"{w} {w}{w}") for i, w in enumerate("pqrs")] + [(9, "b c d")], "item_id long, text string")
    found = phrase_index.overlaps(spark.createDataFrame(rows, "doc_id long, text string"), items, size=3)
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == [(1, 3, 0), (1, 7, 3), (2, 0, 0)]


def test_repeats_leave_other_columns_alone(spark):
    text = " ".join(f"word{i}" for i in range(200))
    df = spark.createDataFrame([(1, text, "mine"), (2, "before " + text, "too")], "doc_id long, text string, removed string")
    out = {r.doc_id: r for r in chunk_dedup.remove_repeats(df, spans_column=None).collect()}
    assert out[1].removed == "mine" and out[2].removed == "too" and len(out[2].text) < 100
    assert chunk_dedup.remove_repeats(df).where("removed IS NULL").count() == 1


def test_loose_phrases():
    lists = [np.array([3, 20]), np.array([5, 22]), np.array([6])]
    assert phrase_index.occurrences(lists, 0).tolist() == []
    assert phrase_index.occurrences(lists, 1).tolist() == [4]


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    fresh = lambda n: " ".join("".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage, short = fresh(60), fresh(10)
    texts = [fresh(80) + " " + passage + " " + fresh(50), fresh(33) + "\n" + passage + "\n" + fresh(70), passage, short + fresh(90),
             short + fresh(90), None, "", "x" * 50_000, "go " * 9000]
    table = docs(spark, texts)
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeats(table.withColumnRenamed("lang", "removed")).collect()}
    for k in (0, 3, 4, 5, 6, 7, 8):
        assert rows[k].text == texts[k] and rows[k].removed is None
    for k in (1, 2):
        assert len(rows[k].text.split()) <= len(texts[k].split()) - 35
        raw, at, kept = texts[k].encode(), 0, b""
        for span in rows[k].removed:
            assert raw[span.start:span.end].decode() in passage + "\n"
            kept, at = kept + raw[at:span.start], span.end
        assert (kept + raw[at:]).decode() == rows[k].text
    assert chunk_dedup.remove_repeats(docs(spark, [])).count() == 0


def test_repeats_made_of_blocks_from_several_documents(spark):
    rng = random.Random(5)
    # Made-up words, so that the blocks share nothing by chance.
    blocks = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(3)]
    table = docs(spark, [*blocks, "\n".join(blocks), "\n".join(blocks)])
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeats(table).collect()}
    assert [rows[k].text for k in range(3)] == blocks
    assert len(rows[3].text.split()) < 60
    assert rows[4].text == "" and [s.words for s in rows[4].removed] == [180]


def test_gear_hash_equals_its_definition():
    data = np.frombuffer(os.urandom(200), np.uint8)
    fast = chunk_dedup.gear_hashes(data)
    for end in range(chunk_dedup.WINDOW, 200):
        h = 0
        for b in data[end - chunk_dedup.WINDOW + 1:end + 1]:
            h = (2 * h + int(chunk_dedup.GEAR[b])) % 2 ** 32
        assert fast[end] == h


def test_archives_round_trip(spark, tmp_path):
    large = "<p>é" * 400
    pages = [(1, "http://a.example/x y", large), (2, None, large), (7, "http://b.example/\r\nX: 1", large), (3, "u", "small"), (4, "u", "small"), (5, "", None), (-6, "u", "")]
    folder = str(tmp_path / "archives")
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.normalise(warc.write_archives(warc.with_revisits(table), folder), folder)
    rows = {r.page_id: r for r in warc.archived_pages(warc.read_members(index, folder)).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
    sidecars = "".join(p.read_text() for p in (tmp_path / "archives").glob("*.idx"))
    assert sorted(line.split("\t")[3] for line in sidecars.splitlines()) == sorted(r.record_id for r in index.collect())


def test_license_statements(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore", "This work is licensed under the GNU General Public License, version 3.",
             "see the Apache License, Version 2.0", "A license to fish costs money.", None, "", "Licensed under CC BY-NC 4.0."]
    found = {(r.doc_id, r.line, r.license) for r in license_scan.license_statements(docs(spark, texts)).collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "GPL-3.0"), (6, 0, "CC-BY-NC-4.0")}


def test_wrapped_notices_tags_and_several_licenses(spark):
    wrap = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(text, 70))
    notices = license_scan.NOTICES
    # Made-up files around the usual notices.
    texts = ["/*\n" + wrap(notices["MIT"][1]) + "\n */", "// SPDX-License-Identifier: (MIT OR Apache-2.0)", wrap(notices["ISC"][1]),
             "Distributed under the MIT licence. Licensed under the Apache License, Version 2.0.",
             wrap(notices["BSD-2-Clause"][1]), wrap(notices["BSD-3-Clause"][2]), wrap("Foo " + notices["LGPL-3.0"][2]),
             "Licensed under the GNU General Public License v1.", "Licensed under CC BY-NC-SA 3.0", "Er kam mit dem Rad."]
    found = [(r.doc_id, r.line, r.license) for r in license_scan.license_statements(docs(spark, texts)).collect()]
    assert sorted(found) == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (1, 0, "MIT"), (2, 0, "ISC"), (3, 0, "Apache-2.0"), (3, 0, "MIT"),
                             (4, 0, "BSD-2-Clause"), (5, 0, "BSD-3-Clause"), (6, 0, "LGPL-3.0"), (8, 0, "CC-BY-NC-SA-3.0")]
    finder = license_scan.NoticeFinder(notices, 0.1)
    for name, wordings in notices.items():
        for text in wordings:
            assert re.search(license_scan.CUES, text) and [r["license"] for r in finder.find(text)] == [name], text


def test_quality_network_gradients():
    rng = np.random.default_rng(0)
    parts, wanted = [rng.integers(32, 127, n, np.uint8).tobytes() for n in (700, 90)], np.array([1, 0])
    network = byte_cnn.ByteNetwork()
    network.weights = [w.astype(np.float64) for w in network.weights]

    def loss():
        p = network.probability(network.forward(parts)[0])
        return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

    for w, g in zip(network.weights, network.gradients(parts, wanted)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-5
        high = loss()
        w[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(g[at], rel=0.02)
        w[at] += 1e-5


def test_quality_scores_held_out_documents(spark):
    rng = random.Random(3)
    # Made-up texts: plain prose against words with symbols behind them.
    plain = lambda: " ".join(rng.choice(["the", "river", "was", "cold", "and", "slow."]) for _ in range(60))
    texts = [plain() if i % 2 else plain().replace(" ", "### ") for i in range(300)] + [None, "", "a" * 200_000]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)] + [(None, 1, 0), (900, None, 0)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r.score for r in byte_cnn.score_quality(table, byte_cnn.fit_quality(table, labels)).collect()}
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(rows[i] >= 0.5) == i % 2 for i in held]) > 0.95
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in rows.values())
    assert byte_cnn.fit_quality(table, labels.where("quality = 1")) is None


def test_quality_of_a_class_with_long_texts_alone(spark):
    # Made-up texts: short prose against long rows of symbols.
    texts = ["the river was cold and slow " * 20 if i % 2 else "## $$ %% " * 500 for i in range(120)]
    table, labels = docs(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    scores = byte_cnn.score_quality(table, byte_cnn.fit_quality(table, labels)).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scores]) > 0.95


def test_compression_picks_the_templates_to_compare():
    """Notices among other words, with as many words changed as may differ."""
    rng = random.Random(9)
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.1)
    noise = lambda n: [bytes(rng.choices(b"abcdeghilnorstu", k=rng.randint(2, 9))) for _ in range(n)]
    picked = total = 0
    for size, templates in finder.templates.items():
        assert finder.ranked(b" ".join(noise(2 * size)), size) == []
        for template in templates:
            words = list(template[3])
            for k in rng.sample(range(len(words)), template[4]):
                words[k] = b"xyzzy"
            before = rng.randint(0, 2 * size - len(words))
            block = noise(before) + words + noise(2 * size - len(words) - before)
            found = finder.ranked(b" ".join(block), size)
            picked, total = picked + (template in found), total + 1
            if not template[4]:
                assert found[0][3] == template[3]
    assert picked >= 0.98 * total
