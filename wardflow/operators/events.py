"""Time-stamped events: validity filters, per-stay summaries, windows and intervals.

Measures are data: a spec lists item ids, open plausibility bounds and a unit
conversion, and compiles to one conditional aggregate per output column, so a
whole fact table is summarised in a single pass. Copies of an event (same
row_id) are removed by a shuffle on row_id, which spreads evenly however hot
an admission or item is; the summary then aggregates per stay with partial
(map-side) aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.functions.numeric import round_half_up
from wardflow.functions.time import hours_between, shift_days, shift_hours


@dataclass(frozen=True)
class Measure:
    name: str
    items: tuple[int, ...]
    low: float | None = None          # open lower bound
    high: float | None = None         # open upper bound
    outputs: tuple[str, ...] = ("min", "max", "mean")
    # Items read in another unit: itemid -> (low, high, scale, offset); value is
    # (v + offset) * scale once inside (low, high).
    converted: dict[int, tuple[float | None, float | None, float, float]] = field(default_factory=dict)

    @property
    def all_items(self) -> list[int]:
        return list(self.items) + list(self.converted)

    def value(self, item: Column, v: Column) -> Column:
        """The measure's value of an event, null when not valid for it."""
        expr = None
        for it, (lo, hi, scale, offset) in self.converted.items():
            cond = (item == it) & _inside(v, lo, hi)
            expr = (F.when(cond, (v + offset) * scale) if expr is None
                    else expr.when(cond, (v + offset) * scale))
        cond = item.isin(list(self.items)) & _inside(v, self.low, self.high)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        return expr


def _inside(v: Column, lo, hi) -> Column:
    c = v.isNotNull()
    if lo is not None:
        c = c & (v > lo)
    if hi is not None:
        c = c & (v < hi)
    return c


# Lab measures per admission: urea nitrogen, platelets, magnesium, albumin, calcium.
LAB_MEASURES = (
    Measure("bun", (51006,)),
    Measure("platelet", (51265,)),
    Measure("magnesium", (50960,), outputs=("max",)),
    Measure("albumin", (50862,), outputs=("min",)),
    Measure("calcium", (50893,), outputs=("min",)),
)

# Vital signs per admission, with open plausibility bounds; Fahrenheit
# temperatures (678, 223761) are valid in (70, 120) and converted to Celsius.
VITAL_MEASURES = (
    Measure("heartrate", (211, 220045), 0, 300),
    Measure("resprate", (615, 618, 220210, 224690), 0, 70),
    Measure("sysbp", (51, 442, 455, 6701, 220050, 220179), 0, 400),
    Measure("diasbp", (8368, 8440, 8441, 8555, 220051, 220180), 0, 300),
    Measure("tempc", (676, 223762), 10, 50,
            converted={678: (70, 120, 1 / 1.8, -32.0), 223761: (70, 120, 1 / 1.8, -32.0)}),
    Measure("glucose", (807, 811, 1529, 3744, 3745, 220621, 225664, 226537), 0, None),
)

URINE_ITEMS = (40055, 226559)
CPAP_DEVICE_ITEMS = (467, 469, 226732)
CPAP_PATTERNS = ("cpap", "bipap mask")

# Body weight items: kilograms as charted; pounds and ounces converted to kg.
WEIGHT_KG_ITEMS = (762, 763, 3580, 3723, 226512)
WEIGHT_FACTORS = {3581: 0.45359237, 3582: 0.0283495231}


def distinct_events(events: DataFrame, cols: list[str]) -> DataFrame:
    """Project `cols` (row_id included) and keep one copy per row_id."""
    keep = ["row_id"] + [c for c in cols if c != "row_id"]
    return events.select(*keep).dropDuplicates(["row_id"])


def summarise(events: DataFrame, keys: list[str], measures, mean_digits: int | None = 2) -> DataFrame:
    """One conditional min/max/mean per measure in a single grouped pass."""
    item, v = F.col("itemid"), F.col("valuenum")
    aggs = []
    for m in measures:
        x = m.value(item, v)
        for o in m.outputs:
            if o == "min":
                aggs.append(F.min(x).alias(f"{m.name}_min"))
            elif o == "max":
                aggs.append(F.max(x).alias(f"{m.name}_max"))
            else:
                mean = F.avg(x)
                aggs.append((round_half_up(mean, mean_digits) if mean_digits is not None else mean)
                            .alias(f"{m.name}_mean"))
    return events.groupBy(*keys).agg(*aggs)


def measure_filter(measures) -> Column:
    items = sorted({i for m in measures for i in m.all_items})
    return F.col("itemid").isin(items)


def lab_summary(labevents: DataFrame, measures=LAB_MEASURES) -> DataFrame:
    """Per (subject_id, hadm_id) lab summaries; every admission with a lab row gets a row."""
    ev = distinct_events(labevents.filter(F.col("hadm_id").isNotNull()),
                         ["subject_id", "hadm_id", "itemid", "valuenum"])
    return summarise(ev, ["subject_id", "hadm_id"], measures)


def not_error(col: str = "error") -> Column:
    return F.coalesce(F.col(col) != 1, F.lit(True))


def vital_summary(chartevents: DataFrame, measures=VITAL_MEASURES) -> DataFrame:
    """Per admission vital-sign summaries from valid, in-bounds chart events.

    The item filter is emitted explicitly so it reaches the Parquet scan.
    """
    item, v = F.col("itemid"), F.col("valuenum")
    valid = None
    for m in measures:
        ok = m.value(item, v).isNotNull()
        valid = ok if valid is None else valid | ok
    ev = (chartevents
          .filter(F.col("hadm_id").isNotNull() & measure_filter(measures) & F.col("valuenum").isNotNull()
                  & not_error())
          .filter(valid))
    ev = distinct_events(ev, ["hadm_id", "itemid", "valuenum"])
    return summarise(ev, ["hadm_id"], measures)


def urine_summary(outputevents: DataFrame, items=URINE_ITEMS) -> DataFrame:
    """Per admission min, max and whole-number (half up) mean urine output."""
    ev = outputevents.filter(F.col("itemid").isin(list(items)) & F.col("hadm_id").isNotNull()
                             & F.col("value").isNotNull() & not_error("iserror"))
    return ev.groupBy("hadm_id").agg(
        F.min("value").alias("urine_min"), F.max("value").alias("urine_max"),
        round_half_up(F.avg("value"), 0).alias("urine_mean"))


def contains_any(c: Column, patterns) -> Column:
    low = F.lower(c)
    out = None
    for p in patterns:
        t = low.contains(p)
        out = t if out is None else out | t
    return F.coalesce(out, F.lit(False))


def cpap_episodes(chartevents: DataFrame, before_hours: float = 1, after_hours: float = 4) -> DataFrame:
    """One CPAP episode per ICU stay from its device readings, widened at both ends."""
    ev = chartevents.filter(F.col("itemid").isin(list(CPAP_DEVICE_ITEMS)) & F.col("icustay_id").isNotNull()
                            & F.col("charttime").isNotNull() & contains_any(F.col("value"), CPAP_PATTERNS))
    return ev.groupBy("icustay_id").agg(
        shift_hours(F.min("charttime"), -before_hours).alias("starttime"),
        shift_hours(F.max("charttime"), after_hours).alias("endtime"))


def events_in_window(stays: DataFrame, events: DataFrame, key: str = "icustay_id",
                     anchor: str = "intime", before_hours: float = 6, after_hours: float = 24,
                     cols: tuple[str, ...] = ("itemid", "charttime", "valuenum")) -> DataFrame:
    """Events of each stay charted in [anchor − before, anchor + after], both ends closed.

    An equi-join on the stay key with the time range as a join condition, so
    the optimizer keeps a hash or sort-merge join on the key.
    """
    ev = distinct_events(events.filter(F.col(key).isNotNull() & F.col("charttime").isNotNull()),
                         [key, *cols])
    s = stays.select(key, anchor)
    cond = ((ev[key] == s[key]) & (ev["charttime"] >= shift_hours(s[anchor], -before_hours))
            & (ev["charttime"] <= shift_hours(s[anchor], after_hours)))
    return (ev.join(s, cond, "inner")
            .select(s[key].alias(key), ev["row_id"], *[ev[c] for c in cols],
                    hours_between(s[anchor], ev["charttime"]).alias(f"hours_from_{anchor}")))


def flag_in_interval(points: DataFrame, intervals: DataFrame, key: str = "icustay_id",
                     time: str = "charttime", start: str = "starttime", end: str = "endtime") -> DataFrame:
    """Add `inside`: whether some interval of the same key holds the point (closed ends).

    Overlapping intervals add no rows: matches are reduced to one flag per point.
    """
    p = points.select("row_id", key, time)
    i = intervals.select(F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    hits = (p.join(i, (p[key] == i["_k"]) & (p[time] >= i["_s"]) & (p[time] <= i["_e"]), "left_semi")
            .select("row_id").withColumn("inside", F.lit(True)))
    return (p.join(hits, "row_id", "left")
            .withColumn("inside", F.coalesce(F.col("inside"), F.lit(False))))


def reading_on_cpap(chartevents: DataFrame, itemid: int = 220045) -> DataFrame:
    """Heart-rate readings flagged when taken inside their ICU stay's CPAP episode."""
    pts = distinct_events(chartevents.filter((F.col("itemid") == itemid) & F.col("icustay_id").isNotNull()
                                             & F.col("charttime").isNotNull()),
                          ["icustay_id", "charttime"])
    flagged = flag_in_interval(pts, cpap_episodes(chartevents))
    return flagged.select("row_id", "icustay_id", "charttime", F.col("inside").alias("on_cpap"))


def stay_weight(icustays: DataFrame, chartevents: DataFrame, echo: DataFrame | None = None) -> DataFrame:
    """Mean charted weight in kg within a day either side of ICU entry, per ICU stay.

    `echo` (hadm_id, charttime, weight in pounds) fills stays without charted
    weight, as a second source.
    """
    items = list(WEIGHT_KG_ITEMS) + list(WEIGHT_FACTORS)
    ev = chartevents.filter(F.col("itemid").isin(items) & F.col("valuenum").isNotNull()
                            & (F.col("valuenum") != 0))
    win = events_in_window(icustays, ev, before_hours=24, after_hours=24)
    kg = F.col("valuenum")
    for it, f in WEIGHT_FACTORS.items():
        kg = F.when(F.col("itemid") == it, F.col("valuenum") * f).otherwise(kg)
    charted = win.groupBy("icustay_id").agg(F.avg(kg).alias("weight_kg"))
    out = icustays.select("icustay_id", "hadm_id", "intime").join(charted, "icustay_id", "left")
    if echo is not None:
        e = echo.select("hadm_id", F.col("charttime").alias("_t"), (F.col("weight") * 0.45359237).alias("_w"))
        j = out.join(e, (out["hadm_id"] == e["hadm_id"]) & (e["_t"] >= shift_days(out["intime"], -7))
                     & (e["_t"] <= shift_days(out["intime"], 1)), "left")
        out = j.groupBy(out["icustay_id"]).agg(F.first("weight_kg").alias("weight_kg"), F.avg("_w").alias("_echo"))
        out = out.select("icustay_id", F.coalesce("weight_kg", "_echo").alias("weight_kg"))
    return out.select("icustay_id", "weight_kg")


# Vasopressor items: carevue ids, then metavision ids; the ids marked as
# divided by weight are charted per minute, not per kilogram.
VASOPRESSORS = {
    "norepinephrine": {"cv": (30047, 30120), "mv": (221906,), "per_weight": (30047,)},
    "epinephrine": {"cv": (30044, 30119, 30309), "mv": (221289,), "per_weight": (30044,)},
    "dopamine": {"cv": (30043, 30307), "mv": (221662,), "per_weight": ()},
    "dobutamine": {"cv": (30042, 30306), "mv": (221653,), "per_weight": ()},
}


def vasopressor_rates(icustays: DataFrame, sources: list[DataFrame], weights: DataFrame) -> DataFrame:
    """First-day maximum rate of four vasopressors per ICU stay.

    Each source holds (icustay_id, itemid, time, rate) rows of one charting system.
    For each drug, the first source with a rate counts. Rates charted per minute
    are divided by the stay's weight.
    """
    stays = icustays.select("icustay_id", "intime")
    items = sorted({item for spec in VASOPRESSORS.values() for kind in ("cv", "mv") for item in spec[kind]})
    per_minute = [item for spec in VASOPRESSORS.values() for item in spec["per_weight"]]
    out = stays.select("icustay_id")
    for number, source in enumerate(sources):
        given = source.where(F.col("itemid").isin(items) & F.col("rate").isNotNull()).join(stays, "icustay_id")
        given = given.where(F.col("time").between(F.col("intime"), shift_hours("intime", 24))).join(weights, "icustay_id", "left")
        rate = F.when(F.col("itemid").isin(per_minute), F.try_divide("rate", "weight_kg")).otherwise(F.col("rate"))
        highest = given.groupBy("icustay_id").agg(*(
            F.max(F.when(F.col("itemid").isin(*spec["cv"], *spec["mv"]), rate)).alias(f"{name}_{number}")
            for name, spec in VASOPRESSORS.items()))
        out = out.join(highest, "icustay_id", "left")
    return out.select("icustay_id", *(F.coalesce(*(f"{name}_{number}" for number in range(len(sources)))).alias(f"rate_{name}")
                                      for name in VASOPRESSORS))


def interpolate_series(points: DataFrame, key: str, order: list[str], value: str, out: str = "value") -> DataFrame:
    """Linear fill of null values along each key's order, by position.

    Leading nulls stay null; trailing nulls take the last known value. Runs as
    running `last` with ignorenulls over one window per key and direction.
    """
    w = Window.partitionBy(key).orderBy(*order)
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Read from the end: a frame that reaches ahead reads the rest of the series for every row.
    fwd = Window.partitionBy(key).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known_pos = F.when(F.col(value).isNotNull(), F.col("_pos"))
    df = points.withColumn("_pos", F.row_number().over(w))
    df = (df.withColumn("_pv", F.last(F.col(value), ignorenulls=True).over(back))
          .withColumn("_pp", F.last(known_pos, ignorenulls=True).over(back))
          .withColumn("_nv", F.last(F.col(value), ignorenulls=True).over(fwd))
          .withColumn("_np", F.last(known_pos, ignorenulls=True).over(fwd)))
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_pv").isNull(), F.lit(None))
              .when(F.col("_nv").isNull(), F.col("_pv"))
              .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv"))
                         * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))))
    return df.withColumn(out, filled.cast("double")).drop("_pos", "_pv", "_pp", "_nv", "_np")
