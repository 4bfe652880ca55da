"""Phrases, shards and conversation trees, against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import phrases, prefix_tree, queries, sharding

DOCS = "doc_id long, text string, lang string, source string, shard string, rows string"


def _phrases(rows, min_count, percent, top):
    """Each language's phrases by plain counting."""
    grams, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                grams[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, counts in grams.items():
        often = {g: a for g, a in counts.items() if len(g) > 1 and a >= min_count}
        held = {pair for g, a in often.items() if len(g) == 3 for pair in (g[:2], g[1:])
                if 100 * a >= percent * counts[pair]}
        scored = []
        for g, a in often.items():
            if g in held:
                continue
            score, k = min((1000000 * a * a // (counts[g[:k]] * counts[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -a, " ".join(g).encode(), counts[g[:k]], counts[g[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "PART_WORDS", 500)
    monkeypatch.setattr(phrases, "SLICE", 64)
    rng = np.random.default_rng(3)
    words = ["New", "york", "the", "é", "a\x01", "a", " ", "b\x1cc", "Zürich", "of", "x", "ß"]
    rows = [(str(rng.choice(["en", "de"])) if i % 5 else None,
             "".join(w + str(rng.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "])) for w in rng.choice(words, 80)))
            for i in range(60)]
    rows += [("en", None), ("fr", ""), (None, ". \n ."), ("und", "new york " * 40), ("en", "New York City, " * 30)]
    docs = spark.createDataFrame([(i, text, lang, None, "own", "own") for i, (lang, text) in enumerate(rows)], DOCS)
    found = phrases.mine_phrases(docs.repartition(3), top=top)
    assert sorted(map(tuple, found.collect())) == _phrases(rows, 10, 50, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 9, 20, 32])
def test_entries_give_their_phrases_back(bits):
    rng = np.random.default_rng(bits)
    first, rest = rng.integers(0, 2**bits, 5000, np.uint64), rng.integers(0, 2**(2 * bits), 5000, np.uint64)
    quotient, remainder = phrases.to_entry(first, rest, bits)
    assert int(quotient.max()) < 2**bits and int(remainder.max()) < 2**(2 * bits)
    assert (phrases._unpacked(phrases._packed(remainder, 2 * bits).tobytes(), 2 * bits) == remainder).all()
    back = phrases.from_entry(quotient, remainder, bits)
    assert (back[0] == first).all() and (back[1] == rest).all()


def test_scores_are_exact_beyond_64_bits(spark):
    words = spark.createDataFrame([(1, "en", "a", 3 * 10**13 + 7), (2, "en", "b", 2 * 10**13 + 3)], "id long, lang string, word string, count long")
    pair = spark.createDataFrame([(1, 2, 0, 10**13 + 1)], "first long, second long, third long, count long")
    row = phrases._scored(pair, words, 50).first()
    assert row["score"] == 1000000 * (10**13 + 1) ** 2 // ((3 * 10**13 + 7) * (2 * 10**13 + 3))


def test_shards_hold_equal_rows_and_mixtures(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    sources = ["big"] * 700 + ["mid"] * 240 + [None] * 48 + [f"own{i}" for i in range(60)]
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), "en", s, "own", "own") for i, s in enumerate(sources)]
    rows += [rows[5], (None, "no id", None, "mid", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.shard_by_mixture(docs).toPandas()
    assert len(found) == len(rows) and found["shard"].between(0, 23).all()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert found.set_index("doc_id").loc[[50, 6], "size"].tolist() == [8, 20]
    source = found["doc_id"].map(lambda i: "mid" if np.isnan(i) else sources[int(i)] or "none")
    for name, count in (("big", 701), ("mid", 241), ("none", 48)):
        share = found[source == name].groupby("shard").size().reindex(range(24), fill_value=0)
        # The 63 sources begin at random parts of a step, which moves the cuts by a few rows.
        assert (abs(share - count / 24) <= 5).all()
    singles = found[source.str.startswith("own")].groupby("shard").size()
    assert len(singles) >= 15 and singles.max() <= 9
    again = sharding.shard_by_mixture(docs.repartition(5)).toPandas()
    order = ["doc_id", "shard", "slot"]
    assert found[order].sort_values(order).reset_index(drop=True).equals(again[order].sort_values(order).reset_index(drop=True))
    assert sharding.shard_by_mixture(docs.limit(0)).count() == 0


def _tree(conversations):
    """Each node's row by walking over all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def _marked(spark, turns):
    return prefix_tree.mark_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))


@pytest.mark.parametrize("run_turns", [3, 40, 200_000])
def test_tree_equals_plain_walk(spark, monkeypatch, run_turns):
    monkeypatch.setattr(prefix_tree, "RUN_TURNS", run_turns)
    monkeypatch.setattr(prefix_tree, "IDS_TOGETHER", 4)
    # Short texts made up for the test stand for chat turns.
    rng = np.random.default_rng(run_turns)
    conversations = {c: [(str(rng.choice(["user", "bot"])), "é" * int(rng.integers(0, 3))) for _ in range(rng.integers(1, 7))]
                     for c in range(60)}
    conversations |= {c: conversations[7] for c in range(100, 130)} | {200: [("user", "on and on")] * 50}
    turns = [(c, d, role, text) for c, listed in conversations.items() for d, (role, text) in enumerate(listed)]
    turns += [(None, 0, "user", "of no conversation")]
    marked = _marked(spark, turns).unionByName(_marked(spark, [(300, 0, "x", "x"), (301, 0, "x", "x")])
                                               .withColumn("turns", F.slice("turns", 1, 0)))
    found = prefix_tree.prefix_tree(marked)
    assert sorted(map(tuple, found.collect()), key=str) == _tree(conversations | {300: [], 301: []})
    assert prefix_tree.prefix_tree(marked.limit(0)).count() == 0


def test_turns_are_ordered_and_nulls_are_empty(spark):
    turns = [(1, 2, None, "c"), (1, None, "user", None), (1, 1, "b", "x"), (1, 1, "a", "y")]
    same = [(1, 0, "user", ""), (1, 1, "a", "y"), (1, 2, "b", "x"), (1, 3, "", "c")]
    assert _marked(spark, turns).collect() == _marked(spark, same).collect()


def test_branched_conversations(spark, sf0001, tmp_path):
    from zlib import crc32
    table = spark.read.parquet(f"{sf0001}/conversations.parquet")
    table.where("conv_id % 7 != 3").write.parquet(str(tmp_path / "conversations.parquet"))
    own = defaultdict(list)
    for c, _, role, text in sorted(table.where("conv_id % 7 != 3").select("conv_id", "turn", "role", "text").collect()):
        own[c].append((role or "", text or ""))
    lent = {c: crc32(str(c).encode()) % 6 for c in own}
    built = {c: own.get(c - c % 100, [])[:lent[c]] + own[c][lent[c]:] for c in own}
    found = queries.conversation_tree(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == _tree(built)
