"""Aligned tokens and vector codes against brute force, and the main text of pages with known parts.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import alignment, bpe, compression, extraction, pages

TEXTS = [
    None, "", " ", "\t", "plain words, twice: plain words", "  a  b\n\n\tc ", "日本語 テキスト ñandú Straße 👍🏽", "odd ▁ sign", "▁",
    "<s> </s> <|endoftext|> <unk>", "unbelievabilities " * 40, "x" * 3000, "3.14159 2026-03-01", "plain words, twice: plain words",
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    return (
        bpe.tokenizer_from_file(spark, os.path.join(folder, "byte_bpe_50k.json")),
        alignment.read_pieces(spark, os.path.join(folder, "piece_bpe_32k.model")),
    )


def spans(tokens):
    at = 0
    for number, data in tokens:
        yield number, at, at + len(data)
        at += len(data)


def compare_all_tokens(text, definition, model):
    """Groups and links of a text by comparing every token with every other."""
    own, char = Tokenizer.from_str(definition), {c: b for b, c in enumerate(bpe.byte_characters())}
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    a = [(i, bytes(char[c] for c in own.id_to_token(i))) for i in own.encode(" " + text, add_special_tokens=False).ids]
    spell = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    b = [(i, spell(pieces.id_to_piece(i))) for i in pieces.encode(text)]
    if not text or {b"".join(d for _, d in side) for side in (a, b)} != {b" " + text.encode()}:
        return 0, 0, [], Counter()
    a, b = list(spans(a)), list(spans(b))
    links = Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f))
    groups, low = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < end) for side in (a, b)))
        low = end
    return len(a), len(b), groups, links


def test_agreement_equals_comparing_all_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(i % 9, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    found = [compare_all_tokens(t or "", *tokenizers) for t in TEXTS]
    counts = sum((f[3] for f in found), Counter())
    most = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    expected = [
        (i % 9, a, b, len(groups), links.total(), sum(n for x, n in links.items() if counts[x] == most[x[1]]),
         sum(n * counts[x] for x, n in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(found)
    ]
    got = alignment.agreement(docs, *tokenizers)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert alignment.agreement(docs.where("false"), *tokenizers).count() == 0


def test_forgetting_windows_changes_nothing(tokenizers, monkeypatch):
    aligner = alignment.Aligner(*tokenizers)
    seen = lambda: [(d["n_groups"], d["groups_sha256"], list(d["links"])) for t in TEXTS for d in aligner.documents([t])]
    before = seen()
    monkeypatch.setattr(alignment, "KEPT_LINKS", 5)
    assert seen() == before


def brute_force_codes(vectors, positions, size, rounds):
    parts = np.array(vectors).reshape(len(vectors), positions, -1)
    books = parts[:size].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        apart = ((parts[:, :, None] - books) ** 2).sum(3)
        codes, errors = apart.argmin(2), apart.min(2).sum(1)
        for p in range(positions) if turn < rounds else ():
            for e in range(books.shape[1]):
                if (own := parts[codes[:, p] == e, p]).size:
                    books[p, e] = own.sum(0) // len(own)
    return codes, errors, books


@pytest.mark.parametrize("rows", [700, 5])
def test_codes_equal_brute_force(spark, rows):
    rng = np.random.default_rng(8)
    # Coarse values give many equal distances.
    vectors = [(np.round(rng.normal(0, 0.3, 32) * 8) / 8).tolist() for _ in range(rows)]
    vectors[3] = vectors[1]
    odd = [(9000, None, "x"), (9001, [], "x"), (9002, [float("nan")] * 32, "x"), (9003, [None] * 32, None), (9004, [math.inf] * 32, "x"), (9005, [1.0], "x")]
    table = spark.createDataFrame([(i, v, None if i % 3 else "a") for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, code string")
    got, books = compression.compress(table.repartition(4), carry=())
    codes, errors, entries = brute_force_codes([[math.floor(256 * x) for x in v] for v in vectors], 16, 64, 2)
    assert {r.vec_id: (list(r.code), r.error) for r in got.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))}
    assert (books.entries == entries).all()


def test_no_vectors_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    got, books = compression.compress(table)
    assert (got.count(), books) == (0, None)
    with pytest.raises(ValueError):
        compression.compress(spark.createDataFrame([(1, [1.0] * 5)], table.schema))


PAGE = """<!DOCTYPE html><html><head><title>Harbour</title><script>if (a < b) document.write("<p>no</p>");</script></head><body>
<div class="site-nav"><a href=/>Home</a> <a href=/n>News</a></div><div class="col-main"><h1>Storm closes &amp; floods the harbour</h1>
<p>The harbour was closed on Monday<br>after a storm damaged the <b>northern</b> wall,   the port authority said.<p>No one was hurt.
<div class="ad-slot">Buy shoes now</div><!-- <p>hidden</p> --><ul><li>Repairs take two weeks.<li>Ships use the southern wall &#8212; for now.</ul></div>
<aside class="right-rail"><h3>Most read</h3><a href=1>One</a><a href=2>Two</a></aside>
<section class="comments"><h2>2 comments</h2><article><p>Great article, thanks a lot for writing it!</p></article></section>
<form class="newsletter"><label>Your address</label><button>Subscribe</button></form><footer>Copyright 2026</footer>"""
MAIN_TEXT = """Storm closes & floods the harbour
The harbour was closed on Monday after a storm damaged the northern wall, the port authority said.
No one was hurt.
Repairs take two weeks.
Ships use the southern wall — for now."""


def test_main_text_of_pages(spark):
    many = "<main>" + "<p>One more paragraph of the long report.</p>" * 5000 + "</main>"
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav><ul><li><a href=/>Menu</a></ul></nav>"), (None, PAGE), (1, PAGE), (5, many), (6, "<div>" * 3000 + "<"), (7, "<p")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    model = extraction.learn(table)
    got = sorted((str(r.page_id), r.t) for r in table.select("page_id", extraction.main_text(F.col("html"), model).alias("t")).collect() if r.page_id not in (6, 7))
    expected = [(1, MAIN_TEXT), (2, ""), (3, ""), (4, ""), (None, MAIN_TEXT), (1, MAIN_TEXT), (5, "\n".join(["One more paragraph of the long report."] * 5000))]
    assert got == sorted((str(i), t) for i, t in expected)
    empty = table.where("false")
    assert empty.select(extraction.main_text(F.col("html"), extraction.learn(empty))).count() == 0


def test_held_out_layouts(spark):
    rng = np.random.default_rng(77)
    texts = [p.split() for p in PAGE.split("<p>")]
    extractor, right = extraction.Extractor(extraction.train(texts)), 0
    for _ in range(200):
        page = pages.made_up_page(texts, rng)
        marked = [b.text.replace(pages.MARK, "").strip() for b in pages.blocks(page, pages.Places()) if pages.MARK in b.text]
        right += extractor.texts([page.replace(pages.MARK, "")]) == ["\n".join(t for t in marked if t)]
    assert right >= 190


def test_slopes_equal_differences():
    """The network's slopes agree with what small changes of its weights do to the loss."""
    rng = np.random.default_rng(2)
    model, sizes = extraction.Labeller(rng), np.array([3, 5])
    x, labels = rng.normal(0, 1, (5, 2, extraction.INPUT)), rng.integers(0, 2, (5, 2)).astype(float)

    def loss():
        s, real = model.scores(x, sizes), np.arange(5)[:, None] < sizes
        return ((np.log1p(np.exp(s)) - labels * s) * real).sum() / real.sum()

    slopes, _ = model.slopes(x, sizes, labels)
    for name in ("dx", "dh", "db", "ux", "uh", "ub", "out", "bias"):
        weights = model.weights[name].reshape(-1)
        for at in rng.integers(0, len(weights), 5):
            kept, around = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = kept + step
                around.append(loss())
            weights[at] = kept
            assert slopes[name].reshape(-1)[at] == pytest.approx((around[0] - around[1]) / 2e-5, abs=1e-6)
