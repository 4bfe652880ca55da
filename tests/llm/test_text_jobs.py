"""Packing, page text, fingerprints, quality and toxicity on small tables built here."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm import fingerprints, packing, pages, private_data, quality, toxicity

DOCS = "doc_id long, text string, ids string, lang string"
WORDS = "the cat sat on a mat and saw some birds near water".split()


def _prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words))


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), tokenizer


def test_pieces_rebuild_every_document(spark, vocabulary):
    ranks, tokenizer = vocabulary
    texts = ["", None, "one", "  two\n\n lines\t's", "é 日本 😀", _prose(1, 9000), _prose(2, 700), _prose(2, 700),
             "one<|endoftext|> two <|endoftext|"]
    docs = spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate(texts)], DOCS)
    found = packing.pack_documents(docs, ranks, round_windows=3).toPandas()
    for doc_id, pieces in found.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert (pieces["doc_tokens"] == len(ids)).all()
    assert set(found["doc_id"]) == set(range(len(texts)))
    for _, window in found.sort_values("offset").groupby("sequence_id"):
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all()
        assert window["length"].sum() <= packing.WINDOW
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_differencing_levels_windows_and_adds_one_when_full():
    sizes = np.random.default_rng(3).integers(1, 600, 400)
    window = packing.deal(sizes, 60)
    sums = np.bincount(window, sizes, 60)
    assert sums.max() - sums.min() < sizes.max() / 10
    assert packing.deal_within(np.array([6, 6, 6]), 10).tolist() in ([0, 1, 2], [2, 1, 0], [0, 2, 1], [1, 2, 0], [1, 0, 2], [2, 0, 1])


PAGE = """<html><head><title>no</title><script>var a="</p>"</script></head><body><nav><a>Home</a><a>More</a></nav>
<div class="cookie-notice">We use cookies for everything we do here, every day.</div>
<article><header><h1>A &amp; B</h1></header><p>First   long paragraph
with&nbsp;words in it.<p>Short.<p>Another long paragraph of the same article.<div class="comments"><p>Nice one, thanks a lot!</p></div>
</article><footer>Imprint and other words</footer></body></html>"""


def test_main_text_keeps_the_article_alone():
    assert pages.main_text(PAGE) == ("A & B\n\nFirst long paragraph with words in it.\n\nShort.\n\n"
                                     "Another long paragraph of the same article.")


def test_main_text_without_an_article_element():
    html = ("<div class=menu><a>x</a> <a>y</a></div><div><p>Hello there, this is a text.<p>Yes.<p>It goes on for a while.</div>"
            "<form>Name <input></form>")
    assert pages.main_text(html) == "Hello there, this is a text.\n\nYes.\n\nIt goes on for a while."


@pytest.mark.parametrize("sizes", [(6, 4), (5, 5), (4, 6), (3, 3, 3)])
def test_main_text_of_an_article_split_over_sections(sizes):
    parts = [[f"Part {i} has a paragraph of some length, number {n}." for n in range(size)] for i, size in enumerate(sizes)]
    sections = "".join("<section>" + "".join(f"<p>{text}</p>" for text in part) + "</section>" for part in parts)
    html = f"<body><nav><a>Home</a></nav><div>{sections}</div><div class=sidebar><p>Something else that is quite long as well.</p></div></body>"
    assert pages.main_text(html) == "\n\n".join(text for part in parts for text in part)


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar">{}</div>', '<article class="post category-social">{}</article>', '<main class="no-comments">{}</main>',
    '<div class="sidebar"><article>{}</article></div>', '<div id="related">{}</div>', '<section class="widget area"><main>{}</main></section>'])
def test_class_names_do_not_cost_an_article(page):
    text = ["The title", "A paragraph of some length that tells the story.", "And another one that brings it to its end."]
    body = f'<div class="article-header"><h1>{text[0]}</h1></div><p>{text[1]}</p><p>{text[2]}</p>'
    around = '<nav><a>Home</a></nav><div class="cookie-banner">We use cookies.</div>{}<div class="site-footer">Imprint</div>'
    assert pages.main_text(around.format(page.format(body))) == "\n\n".join(text)


def test_comments_in_article_elements_stay_out():
    html = ('<article><p>The story is told in one long paragraph of text.</p></article><section class="comments">'
            '<article class="comment">I read it.</article><article class="comment">So did I, twice in fact.</article></section>')
    assert pages.main_text(html) == "The story is told in one long paragraph of text."


def test_page_rows_with_nulls(spark):
    table = spark.createDataFrame([(1, "u", None, "a"), (None, None, "", "b"), (3, "v", "just text", "c")],
                                  "page_id long, url string, html string, text string")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in pages.extract_text(table).collect()}
    assert found == {1: ("", 0), None: ("", 0), 3: ("just text", 9)}
    assert pages.extract_text(table.limit(0)).count() == 0


def test_closed_syncmers_match_their_definition():
    chars = np.frombuffer(_prose(5, 60).encode("utf-32-le"), "<u4").astype(np.uint64)
    k, s = fingerprints.KMER, fingerprints.SMER
    inner = fingerprints._window_hashes(chars, s)
    expected = [i for i in range(len(chars) - k + 1)
                if min(inner[i:i + k - s + 1]) in (inner[i], inner[i + k - s])]
    assert fingerprints.syncmers(chars)[0].tolist() == expected


def test_likeness_follows_shared_text():
    rng = np.random.default_rng(7)
    one, two = ("".join(rng.choice(list("abcdefgh "), 4000)) for _ in range(2))
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(one), mark(one)) == 1
    assert fingerprints.likeness(mark(one), mark(two)) < 0.05
    assert 0.4 < fingerprints.likeness(mark(one), mark(fingerprints.edited_with_next(one, two))) < 0.8
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness("", mark(one)) == 0


def test_edited_text_ends_with_the_next_document(spark):
    import hashlib

    texts = {4: "abcdefgh", 9: "12345678", 11: "x", None: None}
    docs = spark.createDataFrame([(i, t, "x", "en") for i, t in texts.items()], DOCS)
    found = {row["doc_id"]: row for row in fingerprints.compare_with_edited(docs).collect()}
    edited = {4: "abcdef12", 9: "123456x", 11: "x", None: ""}
    assert {i: row["edited_sha256"] for i, row in found.items()} == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in edited.items()}


def test_kneser_ney_probabilities_add_up(spark):
    keys, counts = np.unique(np.concatenate([quality.grams(_prose(i, 30)) for i in range(5)]), return_counts=True)
    some = int(keys[np.argmax(counts)]) >> quality.CHAR_BITS
    alphabet = sorted({int(k) & 0xFFFF for k in keys})
    unseen = [some << quality.CHAR_BITS | char for char in alphabet]
    rows = [(k, int(n)) for k, n in zip(keys.astype(np.int64).tolist(), counts)]
    rows += [(k, 0) for k in unseen if k not in set(keys.tolist())]
    found = {r["gram"]: r["probability"] for r in quality.gram_probabilities(
        spark.createDataFrame(rows, "gram long, trusted long")).collect()}
    total = sum(found[k] for k in unseen)
    assert 0.9 < total < 1 and min(found.values()) > 0  # the rest is for characters never seen


def test_quality_keeps_prose_and_drops_noise(spark):
    rng = np.random.default_rng(1)
    noise = ["".join(rng.choice(list("#%$*!XQZ"), 200)) for _ in range(5)]
    rows = [(i, _prose(i, 60), "x", "en" if i % 2 else None) for i in range(60)]
    rows += [(100 + i, text, "x", "en") for i, text in enumerate(noise)] + [(200, None, "x", "en"), (201, "", "x", None)]
    docs = spark.createDataFrame(rows, DOCS)
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(None,), (3,)], "doc_id long")
    kept = {row["doc_id"]: row["kept"] for row in quality.score_quality(docs, trusted).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in kept if i >= 100)
    assert len(kept) == 67


def test_terms_are_words_and_starts_of_longer_words():
    texts = ["Motorways, motorway MOTOR moto", None, "", "é_1 motor"]
    row, term, count = toxicity.terms_of(texts)
    # motorways, motorway, motor and moto; the starts moto* of three words and motor* of two.
    assert sorted(count[row == 0].tolist()) == [1, 1, 1, 1, 2, 3]
    assert np.bincount(row, minlength=4).tolist() == [6, 0, 0, 3]
    assert len(set(term[row == 0]) & set(term[row == 3])) == 2


def test_nearest_examples_equal_brute_force(monkeypatch):
    for name, value in {"COMMON": 9, "BLOCK": 16, "PIVOTS": 5, "PART": 100}.items():
        monkeypatch.setattr(toxicity, name, value)
    rng = np.random.default_rng(2)
    terms = np.unique(toxicity.terms_of([f"t{i}" for i in range(40)])[1])
    importance = rng.uniform(1, 3, 40)
    texts = [" ".join(f"t{i}" for i in rng.integers(0, 40, rng.integers(1, 8))) for _ in range(700)]
    row, term, count = toxicity.known_terms(texts, terms)
    index = toxicity.NearestExamples(terms, importance, 0.1, np.arange(700), np.arange(700) % 2, toxicity.packed(row, term, count, 700))
    dense = np.zeros((700, 40))
    dense[row, term] = toxicity.unit_weights(row, term, count, importance)
    assert np.allclose((dense ** 2).sum(axis=1), 1)
    for n, (_, cosines) in enumerate(index.nearest(texts)):
        assert np.allclose(cosines, np.sort(dense @ dense[n])[::-1][:toxicity.NEIGHBOURS], atol=1e-6)


def test_calibrated_votes_match_the_share_of_labels():
    rng = np.random.default_rng(4)
    votes = rng.uniform(0.01, 0.99, 20_000)
    odds = np.log(votes / (1 - votes))
    toxic = (rng.uniform(size=len(votes)) < 1 / (1 + np.exp(1 - 2 * odds))).astype(int)
    slope, shift = toxicity.fit_calibration(votes, toxic)
    assert abs(slope - 2) < 0.1 and abs(shift + 1) < 0.1
    assert toxicity.fit_calibration(votes, np.zeros(len(votes))) == (1.0, 0.0)


def test_toxicity_learns_from_labels(spark):
    # "gruk" and "blarg" are made-up insults.
    rows = [(i, _prose(i, 40) + (" gruk blarg" if i % 3 == 0 else ""), "x", "en") for i in range(240)] + [(500, None, "x", "en")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(docs, labels).collect()}
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i in range(160, 240))
    assert 0 <= found[500] < 0.5


def test_clean_examples_are_neighbours_of_clean_texts(spark):
    # "gruk" is a made-up insult.
    rows = [(i, _prose(i, 40) + (" gruk" if i % 3 == 0 else ""), "x", "en") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    found = {row["doc_id"]: row["nearest"] for row in toxicity.score_toxicity(docs, labels).collect()}
    for i in range(200):
        assert len(found[i]) == toxicity.NEIGHBOURS and all((n % 3 == 0) == (i % 3 == 0) for n in found[i])


def test_trees_learn_from_every_labelled_proposal(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(private_data, "saved", lambda rows: seen.append(rows.count()) or rows.limit(0))
    features = [(F.col("id") % 7).cast("double").alias(name) for name in private_data.FEATURES]
    proposals = spark.range(20_100).select(F.col("id").alias("doc_id"), F.col("id").alias("text_hash"), F.lit(0).alias("start"),
                                           (F.col("id") % 2).cast("double").alias("label"), *features)
    assert private_data._accepted(proposals, 0.99).count() == 0
    assert seen == [20_100]
