"""Near-duplicates, repeated lines, vectors, mixing and personal data, against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import line_dedup, mixing, private_data, simhash, vector_dedup
from wardflow.llm.components import connected_components

DOCS = "doc_id long, text string, component_id string, lang string, source string"


def _components(count, links):
    root = list(range(count))
    for _ in range(count):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bit_sliced_distances_equal_bit_counts():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 2**63, 300, np.uint64)
    right = np.concatenate([left[:200] ^ np.uint64(1) << rng.integers(0, 64, 200, np.uint64), left[200:] ^ np.uint64(0b1011), left[:9]])
    apart = np.bitwise_count(left[:, None] ^ right)
    for radius in (0, 1, 2, 3, 5):
        found = set(zip(*(x.tolist() for x in simhash.within_radius(left, right, radius))))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(apart <= radius))))


def test_near_duplicate_documents(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    texts = base + [text + " end" for text in base] + [base[0], base[0], "", None, "Hi", "hi", "\t \n"]
    docs = spark.createDataFrame([(i, t, "x", "en", None) for i, t in enumerate(texts)], DOCS)
    found = {row["doc_id"]: row for row in simhash.near_duplicates(docs).collect()}
    marks = [simhash.fingerprint(text) for text in texts]
    links = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    assert [found[i]["component_id"] for i in range(len(texts))] == _components(len(texts), links)
    assert found[0]["fingerprint"] == f"{marks[0]:016x}" and found[26]["fingerprint"] == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_join_finds_every_close_pair(edits):
    rng = np.random.default_rng(edits)
    lines = []
    for _ in range(60):
        line = "".join(rng.choice(list("abé"), rng.integers(edits + 1, 20)))
        cut = rng.integers(0, len(line))
        lines += [line, line[:cut] + "b" * rng.integers(0, 3) + line[cut + rng.integers(0, 2):]]
    i, j = np.triu_indices(len(lines), 1)
    close = np.array([_edits(lines[a], lines[b]) <= edits for a, b in zip(i, j)])
    assert (line_dedup.within_edits(lines, i, j, edits) == close).all()
    keys = [set(line_dedup.substrings(line, edits)) for line in lines]
    assert all(keys[a] & keys[b] for a, b in zip(i[close], j[close]) if min(len(lines[a]), len(lines[b])) > edits)


def test_repeated_lines_leave_their_first_place(spark):
    long = "A line that is long enough to be compared with edits."
    rows = [(2, f"{long}\nown two\n\nshort"), (1, f"own one\n {long.replace('long', 'lone')} \nshort"), (3, None), (4, ""),
            (5, f"{long[:-1]}\nshore"), (5, "another text of the same id"), (None, "short\nshort")]
    docs = spark.createDataFrame([(i, t, "x", "en", "s") for i, t in rows], DOCS).withColumn("removed", F.lit("own"))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    texts = sorted((row["doc_id"] or 0, row["text"] or "") for row in found.collect())
    assert texts == [(0, "short"), (1, f"own one\n {long.replace('long', 'lone')} "), (2, "own two\n"), (3, ""), (4, ""),
                     (5, "another text of the same id"), (5, "shore")]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lattice_cells_are_the_nearest_points():
    points = np.random.default_rng(5).normal(size=(200, 8)) * 2
    cell = vector_dedup.nearest_cell(points)
    assert ((2 * cell % 2).std(axis=1) == 0).all() and (cell.sum(axis=1) % 2 == 0).all()
    away = ((points - cell) ** 2).sum(axis=1)
    for i in range(8):
        for j in range(i):
            for a in (-1, 1):
                for b in (-1, 1):
                    step = np.zeros(8)
                    step[i], step[j] = a, b
                    assert (away <= ((points - cell - step) ** 2).sum(axis=1) + 1e-9).all()


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(20, 32))
    vectors = np.concatenate([base, base[:10] * 3 + rng.normal(size=(10, 32)) * 0.05, np.repeat(base[:1], 5, axis=0),
                              base[1] + rng.normal(size=(40, 32)) * 0.02])
    labels = [i % 2 if i < 20 else (i - 20) % 2 if i < 30 else 0 if i < 35 else 1 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, vectors[0].tolist(), None), (904, [1.0, None], 1), (905, [], 0)]
    found = {row["vec_id"]: row for row in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == _components(len(rows), np.argwhere(near).tolist())
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, *_ in odd)


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([(s, l, 10 * (i + 1) + j) for i, s in enumerate("abc") for j, l in enumerate(["en", "de", None])],
                                  "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "value string, share double"),
               "lang": spark.createDataFrame([("en", 0.6), ("de", 0.3), (None, 0.1)], "value string, share double")}
    raked = mixing.rake(cells, targets, tolerance=1e-6).toPandas()
    shares = raked.groupby("lang", dropna=False)["weight"].sum() / raked["weight"].sum()
    assert np.allclose([shares["en"], shares["de"]], [0.6, 0.3], atol=1e-4)
    assert np.allclose(raked.groupby("source")["weight"].sum() / raked["weight"].sum(), [0.5, 0.3, 0.2], atol=1e-4)


def test_sample_keeps_the_asked_share(spark):
    rows = [(i, "some words of a text " * (1 + i % 3), "x", "en" if i % 3 else None, f"s{i % 2}") for i in range(300)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.sample_to_targets(docs, kept_tokens=0.5).toPandas()
    assert len(found) == 301 and found["probability"].between(0, 1).all()
    assert abs((found["tokens"] * found["probability"]).sum() / found["tokens"].sum() - 0.5) < 0.01
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0


# All addresses and numbers here are made up for the test.
PRIVATE = ["a@b.com_x@y.z a@b", "a@b.c@d.e.f", "1.2.3.4.5 001.02.3.255 256.1.1.1 1.2.3", "4111 1111 1111 1111 4111111111111112",
           "+1 (743) 555-3824. +49 30 1234567 +1", "😀 x@y.zz é +12345678", "", None, "x@" + "a." * 20000 + "b", "7" * 20000]


def _checked_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m, d: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and sum(
            x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text or "")
            if good(m.group(), [int(c) for c in m.group() if c in "0123456789"])]


def test_checked_spans_of_personal_data(spark):
    docs = spark.createDataFrame([(i, t, "x", "en", "s") for i, t in enumerate(PRIVATE)], DOCS)
    for row in private_data.find_private_data(docs).collect():
        assert [tuple(span) for span in row["base"]] == _checked_spans(PRIVATE[row["doc_id"]])
        assert set(row["base"]) <= set(row["spans"])
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_national_phone_numbers_are_added(spark):
    # All numbers here are made up for the test.
    rng = np.random.default_rng(8)
    rows = [f"call +49 {rng.integers(20, 99)} {rng.integers(10**6, 10**7)} or +1 {rng.integers(200, 999)}-555-{rng.integers(1000, 9999)} now"
            for _ in range(100)] + [f'an id="{rng.integers(10**8, 10**12)}" here' for _ in range(200)]
    asked = {900: "call 555-123-4567 now", 901: "phone: 030 1234567", 902: "the sum 4111 1111 1111 1112 is no card"}
    docs = spark.createDataFrame([*enumerate(rows), *asked.items()], "doc_id long, text string")
    found = {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in private_data.find_private_data(docs).collect()}
    assert found[900] == [("phone", 5, 17)] and found[901] == [("phone", 7, 18)] and found[902] == []
    assert all(len(found[i]) == 2 for i in range(100)) and not any(found[i] for i in range(100, 300))


def test_rare_languages_get_topics_by_content(spark):
    rng = np.random.default_rng(9)
    words = [[f"{topic}{i}" for i in range(6)] for topic in "ab"]
    # What every text of a language holds says nothing of its topic, even if it is a topic's word elsewhere.
    common = {"en": ["the"] * 20, "rare": ["a0"] * 60}
    rows = [(i, " ".join([*rng.choice(words[i % 2], 20), *common[lang]]), "s", lang)
            for i in range(40_004) for lang in ["en" if i < 40_000 else "rare"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    topic = {row["doc_id"]: row["topic"] for row in mixing.assign_topics(docs, topics=2).collect()}
    assert len(topic) == len(rows)
    assert [topic[i] for i in range(40_000, 40_004)] == [topic[i] for i in range(4)] and topic[0] != topic[1]
