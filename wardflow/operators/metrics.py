"""Evaluation of scored rows (id, label, score[, group columns]).

One job evaluates every model and repeat at once: group columns are carried
through every aggregate. Curves use running sums over distinct scores,
computed range by range (`exact_rank`), never in a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.operators.ordering import exact_rank


def score_counts(scored: DataFrame, by: list[str] | None = None, label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with class totals per group."""
    by = list(by or [])
    per = scored.groupBy(*by, score).agg(F.sum(F.col(label)).cast("long").alias("pos"),
                                         F.sum(1 - F.col(label)).cast("long").alias("neg"))
    tot = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.join(F.broadcast(tot), by) if by else per.crossJoin(F.broadcast(tot))


def cumulative(scored: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score (descending), the cumulative positives `tp` and negatives `fp`."""
    by = list(by or [])
    c = score_counts(scored, by, label, score)
    return exact_rank(c, [(score, False)], (score, False), by=by, out="point",
                      sums={"tp": "pos", "fp": "neg"})


def roc_curve(scored: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr): a row is positive when score >= threshold; starts at (+inf, 0, 0)."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    pts = c.select(*by, F.col(score).cast("double").alias("threshold"),
                   F.try_divide(F.col("fp"), F.col("N")).alias("fpr"), F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))
    start = c.select(*by).distinct() if by else c.sparkSession.range(1).select()
    start = start.select(*by, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half); null when a class is empty."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    area = F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos")))
    g = c.groupBy(*by).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"), area.alias("_a"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_a") / (2.0 * F.col("positives") * F.col("negatives")))
    return g.select(*by, "positives", "negatives", auc.alias("auc"))


def pr_auc(scored: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under precision-recall, starting at recall 0 and precision 1."""
    by = list(by or [])
    c = cumulative(scored, by, label, score)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    ptp, pfp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prev_prec = F.when(ptp + pfp == 0, F.lit(1.0)).otherwise(ptp / (ptp + pfp))
    piece = F.try_divide(F.col("pos"), F.col("P")) * (prec + prev_prec) / 2
    return c.groupBy(*by).agg(F.sum(piece).alias("pr_auc"))


def rank_roc(scored: DataFrame, id_col: str, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Cumulative fpr and tpr at each rank, rows ordered by score descending, ties by id."""
    by = list(by or [])
    d = scored.withColumn("_pos", F.col(label).cast("long")).withColumn("_neg", 1 - F.col(label).cast("long"))
    tot = d.groupBy(*by).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    r = exact_rank(d, [(score, False)], (id_col, True), by=by, out="rank", sums={"tp": "_pos", "fp": "_neg"})
    r = r.join(F.broadcast(tot), by) if by else r.crossJoin(F.broadcast(tot))
    return r.select(*by, "rank", F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
                    F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))


def mean_roc(scored: DataFrame, id_col: str, repeat: str = "repeat", label: str = "label",
             score: str = "score") -> DataFrame:
    """Rank-wise ROC rates averaged over repeats, and the trapezoid area of the mean curve."""
    r = rank_roc(scored, id_col, [repeat], label, score)
    m = r.groupBy("rank").agg(F.avg("fpr").alias("fpr"), F.avg("tpr").alias("tpr"))
    prev = m.select((F.col("rank") + 1).alias("rank"), F.col("fpr").alias("_pf"), F.col("tpr").alias("_pt"))
    seg = m.join(prev, "rank", "left").select(
        "rank", "fpr", "tpr",
        ((F.col("fpr") - F.coalesce("_pf", F.lit(0.0))) * (F.col("tpr") + F.coalesce("_pt", F.lit(0.0))) / 2).alias("_a"))
    area = seg.agg(F.sum("_a").alias("auc"))
    return seg.crossJoin(F.broadcast(area)).select(F.col("rank").cast("long"), "fpr", "tpr", "auc")


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, by=None, label: str = "label",
                     score: str = "score") -> DataFrame:
    """Counts per (actual, predicted) in {0,1}², zero cells included."""
    by = list(by or [])
    pred = F.when(F.col(score) >= threshold, 1).otherwise(0)
    counts = scored.groupBy(*by, F.col(label).cast("int").alias("actual"), pred.alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    groups = scored.select(*by).distinct() if by else None
    grid = groups.crossJoin(cells) if groups is not None else cells
    return (grid.join(counts, by + ["actual", "predicted"], "left")
            .select(*by, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def _cells(scored, threshold, by, label, score):
    cm = confusion_matrix(scored, threshold, by, label, score)
    return cm.groupBy(*by).agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))
                                       ).cast("double").alias(n)
                                 for a, p, n in [(1, 1, "tp"), (0, 1, "fp"), (0, 0, "tn"), (1, 0, "fn")]])


def _ratio(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(scored: DataFrame, threshold: float = 0.5, by=None, label: str = "label",
                          score: str = "score") -> DataFrame:
    """Per class, macro and weighted precision, recall, F1 and support; accuracy, balanced accuracy, MCC."""
    by = list(by or [])
    c = _cells(scored, threshold, by, label, score)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    mcc = _ratio(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
    entries = [("0", "precision", p0), ("0", "recall", r0), ("0", "f1", f0), ("0", "support", s0),
               ("1", "precision", p1), ("1", "recall", r1), ("1", "f1", f1), ("1", "support", s1),
               ("macro", "precision", (p0 + p1) / 2), ("macro", "recall", (r0 + r1) / 2),
               ("macro", "f1", (f0 + f1) / 2), ("macro", "support", total),
               ("weighted", "precision", _ratio(p0 * s0 + p1 * s1, total)),
               ("weighted", "recall", _ratio(r0 * s0 + r1 * s1, total)),
               ("weighted", "f1", _ratio(f0 * s0 + f1 * s1, total)), ("weighted", "support", total),
               ("overall", "accuracy", _ratio(tp + tn, total)), ("overall", "balanced_accuracy", (r0 + r1) / 2),
               ("overall", "mcc", mcc)]
    return c.select(*by, F.explode(F.array(*[
        F.struct(F.lit(k).alias("class"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
        for k, m, v in entries])).alias("e")).select(*by, "e.class", "e.metric", "e.value")


def cohen_kappa(scored: DataFrame, threshold: float = 0.5, by=None, label: str = "label",
                score: str = "score") -> DataFrame:
    """Accuracy and Cohen's kappa from the confusion counts."""
    by = list(by or [])
    c = _cells(scored, threshold, by, label, score)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    po = (tp + tn) / n
    pe = ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / (n * n)
    return c.select(*by, po.alias("accuracy"), F.try_divide(po - pe, 1 - pe).alias("kappa"))


def mean_prediction(scored: DataFrame, id_col: str, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Mean score per id over repeats and the majority vote (ties vote 1)."""
    return scored.groupBy(id_col).agg(
        F.avg(score).alias("mean_score"),
        F.when(F.count_if(F.col(score) >= threshold) * 2 >= F.count(F.col(score)), 1).otherwise(0).alias("vote"))


HULL_POINTS = 100_000


def upper_hull(fp: list[int], tp: list[int]) -> list[int]:
    """Positions of the upper convex hull's corners of points that ascend in both counts."""
    kept: list[int] = []
    for i in range(len(fp)):
        while len(kept) > 1:
            a, b = kept[-2:]
            if (tp[b] - tp[a]) * (fp[i] - fp[a]) > (tp[i] - tp[a]) * (fp[b] - fp[a]):
                break
            kept.pop()
        kept.append(i)
    return kept


def expected_loss(fpr: np.ndarray, tpr: np.ndarray, positive: float) -> float:
    """The least loss at the corners of a hull, averaged over costs c with density c (1 - c)^(b - 1).

    A false positive costs c and a false negative 1 - c; b = 1 + negatives /
    positives, so the likeliest c is the share of positives. The hull runs from
    (0, 0) to (1, 1). Each corner is best between the costs at which its two edges
    break even, and there the integral has a closed form.
    """
    negative = 1 - positive
    b = 1 + negative / positive
    rise, run = positive * np.diff(tpr), negative * np.diff(fpr)
    u = 1 - np.concatenate([[1.0], rise / (rise + run), [0.0]])
    false_positive = u ** b / b - 2 * u ** (b + 1) / (b + 1) + u ** (b + 2) / (b + 2)
    false_negative = u ** (b + 1) / (b + 1) - u ** (b + 2) / (b + 2)
    return float(np.sum(negative * fpr * np.diff(false_positive) + positive * (1 - tpr) * np.diff(false_negative)))


def h_measure(scored: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Hand's H with Gini, KS, the area under the ROC curve and that under its convex hull.

    The curve is cut into pieces of bounded length, each piece is reduced to its
    hull, and the hulls are merged, so no task sees the whole curve. Everything is
    null when a class is empty.
    """
    by = list(by or [])
    curve = cumulative(scored, by, label, score).withColumn("piece", F.floor(F.col("point") / HULL_POINTS))
    corners = ", ".join([*(f"`{c}` {curve.schema[c].dataType.simpleString()}" for c in by), "fp long, tp long, N long, P long"])
    values = ", ".join([*(f"`{c}` {curve.schema[c].dataType.simpleString()}" for c in by), "h double, ks double, hull_auc double"])

    def reduce_piece(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["fp", "tp"], ignore_index=True)
        return piece.loc[upper_hull(piece["fp"].tolist(), piece["tp"].tolist()), [*by, "fp", "tp", "N", "P"]]

    def measure(hulls: pd.DataFrame) -> pd.DataFrame:
        n, p = int(hulls["N"].iloc[0]), int(hulls["P"].iloc[0])
        out = hulls[by].head(1).assign(h=np.nan, ks=np.nan, hull_auc=np.nan)
        if n and p:
            points = sorted({(0, 0), *zip(hulls["fp"].tolist(), hulls["tp"].tolist())})
            kept = upper_hull([x for x, _ in points], [y for _, y in points])
            fpr, tpr = (np.array([points[i][axis] / total for i in kept]) for axis, total in ((0, n), (1, p)))
            ends = np.array([0.0, 1.0])
            share = p / (n + p)
            out = out.assign(h=1 - expected_loss(fpr, tpr, share) / expected_loss(ends, ends, share),
                             ks=(tpr - fpr).max(), hull_auc=np.trapezoid(tpr, fpr))
        return out

    found = (curve.select(*by, "piece", "fp", "tp", "N", "P").groupBy(*by, "piece").applyInPandas(reduce_piece, corners)
             .groupBy(*by).applyInPandas(measure, values))
    auc = roc_auc(scored, by, label, score).select(*by, "auc")
    out = found.join(auc, by) if by else found.crossJoin(auc)
    known = {c: F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("h", "ks", "hull_auc")}
    return out.select(*by, known["h"], (2 * F.col("auc") - 1).alias("gini"), known["ks"], "auc", known["hull_auc"])


# ---------------------------------------------------------------- results tables


def score_matrix(results: DataFrame, metric: str = "auc", split: str = "test", by=("model",)) -> DataFrame:
    """Mean, sample sd and count of a metric's non-null values per model over repeats."""
    r = results.filter((F.col("metric") == metric) & (F.col("split") == split) & F.col("value").isNotNull())
    return r.groupBy(*by).agg(F.avg("value").alias("mean_auc"), F.stddev_samp("value").alias("sd_auc"),
                              F.count("value").alias("repeats"))


def leaderboard(results: DataFrame, models: DataFrame, metric: str = "auc", split: str = "test") -> DataFrame:
    """Models ranked by mean metric (1 best; ties share the smaller rank; no value, no rank)."""
    m = score_matrix(results, metric, split).select("model", "mean_auc")
    out = models.join(m, "model", "left")
    w = Window.orderBy(F.col("mean_auc").desc())
    ranked = out.filter(F.col("mean_auc").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.unionByName(out.filter(F.col("mean_auc").isNull()).withColumn("rank", F.lit(None).cast("int")))


def select_best(results: DataFrame, models: DataFrame, metric: str = "auc") -> DataFrame:
    """Per model, the repeat with the best validation metric (ties: smaller repeat) and its test value."""
    r = results.filter(F.col("metric") == metric)
    val = r.filter((F.col("split") == "val") & F.col("value").isNotNull())
    best = val.groupBy("model").agg(F.max_by(F.struct(F.col("repeat").alias("best_repeat"), F.col("value").alias("val_auc")),
                                             F.struct(F.col("value"), -F.col("repeat"))).alias("b"))
    best = best.select("model", "b.best_repeat", "b.val_auc")
    test = r.filter(F.col("split") == "test").select("model", F.col("repeat").alias("best_repeat"),
                                                     F.col("value").alias("test_auc"))
    return (models.join(best, "model", "left").join(test, ["model", "best_repeat"], "left")
            .select("model", F.col("best_repeat").cast("int"), "val_auc", "test_auc"))
