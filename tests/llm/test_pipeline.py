"""The corpus stages on small documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

WORDS = {"en": "the cat sat on a mat and saw some birds near water while rain fell over old stone walls".split(),
         "de": "der hund lief durch den wald und sah einen vogel am fluss als regen auf alte mauern fiel".split()}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, lang: str) -> str:
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(WORDS[lang], 14)) for _ in range(6))


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _text(i, lang), lang, f"s{i % 3}") for i in range(120) for lang in ["de" if i % 4 == 0 else "en"]]
    rows += [(200 + i, rows[5][1], "en", "s1") for i in range(10)]
    rows += [(300, None, "en", "s1"), (301, "", None, None), (302, "Zq xkcd 0x77 ;;; vvv qqq zzz " * 20, "en", "s2")]
    docs = [(*row, len(row[1] or "")) for row in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(0, 120, 2)] + [(302, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_pass_documents_on(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, tables_dir)
    assert good.columns == docs.columns and good.exceptAll(docs).isEmpty()
    kept = {row.doc_id for row in good.select("doc_id").collect()}
    assert 302 not in kept and len(kept & set(range(120))) > 100

    cut = corpus_pipeline.cut_repeated_lines(spark, docs, tables_dir)
    texts = {row.doc_id: row for row in cut.collect()}
    assert cut.columns == docs.columns and len(texts) == docs.count()
    assert texts[5].text == _text(5, "en")
    assert all(not texts[200 + i].text.strip() and texts[200 + i].n_chars == len(texts[200 + i].text) for i in range(10))

    single = corpus_pipeline.keep_one_of_each_group(spark, docs, tables_dir)
    left = {row.doc_id for row in single.collect()}
    assert single.columns == docs.columns and 5 in left and not left & set(range(200, 210))

    mixed = corpus_pipeline.draw_mix(spark, docs, tables_dir)
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count() and mixed.exceptAll(docs).isEmpty()


def test_windows_hold_documents_of_all_stages(spark, tables_dir):
    windows = corpus_pipeline.run(spark, tables_dir).toPandas()
    # Of the copies, one is left without text: its lines are all taken out.
    others = windows[windows["doc_id"] >= 120]
    assert len(windows) > len(others) and len(others) <= 1 and (others["doc_tokens"] == 1).all()
    for _, window in windows.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == (window["length"].cumsum() - window["length"]).tolist()
