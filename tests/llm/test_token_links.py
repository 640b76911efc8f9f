"""Token alignment against a plain walk over every document."""

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adresponse.llm import jobs, token_links

# Made-up texts with unusual characters, spacing and strings of special tokens.
ODD = [None, "", " ", "  two  spaces ", "a\n b", " lead", "trail ", "ÀÉ’s İstanbul ΟΔΟΣ", "it's we're", "<|endoftext|>x <s> </s>",
       "aaaa" * 50, "\t\x1c\x85 x", "你好 世界🙂", "½ ² Ⅷ 12", "a▁b", "\x00 x", "word " * 3000, "two  spaces", "two  spaces"]


def plain_links(text, a_tokenizer, b_model):
    """Linked token ids and groups of one text, token by token."""
    spaced = " " + (text or "")
    encoded = a_tokenizer.encode(spaced, add_special_tokens=False)
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
         for i in b_model.encode(text or "")]
    if not text or b"".join(t for _, t in a) != spaced.encode() or b"".join(t for _, t in b) != spaced.encode():
        return [], [], 0, 0
    links, groups, i, j, ea, eb, own = [], [], 0, 0, len(a[0][1]), len(b[0][1]), ([], [])
    own[0].append(a[0][0])
    own[1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = ea <= eb, eb <= ea
        if step_a and step_b:
            groups.append("|".join(",".join(map(str, x)) for x in own))
            own = ([], [])
        if step_a:
            i += 1
        if step_b:
            j += 1
        if i == len(a):
            return links, groups, len(a), len(b)
        if step_a:
            ea += len(a[i][1])
            own[0].append(a[i][0])
        if step_b:
            eb += len(b[j][1])
            own[1].append(b[j][0])


def test_links_equal_a_plain_walk(spark):
    rng = random.Random(8)
    texts = ODD + [" ".join(rng.choice(["the", "Thelyouble", "naïve.", "l'été", "x=1;", "\n", "ſt", "œuvre"]) for _ in range(rng.randint(1, 80)))
                   for _ in range(150)]
    a = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    plain = [plain_links(t, a, b) for t in texts]
    count = Counter(pair for links, *_ in plain for pair in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, held string, batch int").repartition(5)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    groups = {r.doc_id: r.groups for r in token_links.token_groups(docs, *files).collect()}
    rows = token_links.token_links(docs, *files).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        links, made, n_a, n_b = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(made), len(links)), texts[r.doc_id]
        assert r.n_best == sum(count[p] == best[p[0]] for p in links)
        assert r.count_sum == sum(count[p] for p in links)
        assert groups[r.doc_id] == (";".join(made) or None)
        assert r.groups_sha256 == (hashlib.sha256(";".join(made).encode()).hexdigest() if made else "")
    assert token_links.token_links(docs.limit(0), *files).count() == 0
