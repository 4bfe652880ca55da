"""Spans of personal data: exact patterns, and candidates accepted by boosted trees.

Mail addresses, IP addresses, card and phone numbers that match their pattern
and pass its check are always spans. A generous generator proposes further
spans, which may overlap those. Where a proposal overlaps a checked span it is a
positive example; where a check has refuted it, or letters run into it, it is a
negative one. A failed card check refutes only what is too long for a phone
number. Gradient-boosted trees learn from format and context, but not from what
decides the labels, so that they can accept national phone numbers and account
numbers. The lowest threshold with the wanted precision on held-out examples
selects what is added.

Everything runs in Spark's own expressions and in MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.components import saved

#: Possessive groups keep matching linear in the text; a match starts at the
#: beginning of a run or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
PROPOSALS = (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"
             r"|[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}+|(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]{7,}+")
#: What a text must hold for a match; others are not searched.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "proposals": r"[0-9]|[\[(]at[\])]"}
CONTEXT = 24
HINTS = r"(?i)(?:tel|phone|fon|call|mobil|cell|fax|mail|contact|whatsapp|sms)[^\p{L}]*$"
FEATURES = ("digits", "separators", "groups", "brackets", "dots", "at", "hint")
#: Phone numbers are checked only with a country code; their format is that of the rest.
COUNTRY_CODE = r"^\+[0-9]{1,3}(?=[ (.-])[ .-]*"
PHONE_DIGITS = 15
ACCOUNT = "^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"
MIN_EXAMPLES = 20
PRECISION = 0.99
MATCH = "struct<start:int,end:int,hit:string,before:string,after:string>"


def with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add an array of leftmost, non-overlapping matches in `text`, with places in code points.

    What stands between the matches gives their places and their context.
    """
    cut = (rows.withColumn("searched", F.when(F.col("text").rlike(NEEDS[name]), F.col("text")).otherwise(""))
           .withColumn("gaps", F.split("searched", pattern, -1))
           .withColumn("hits", F.regexp_extract_all("searched", F.lit(pattern), F.lit(0))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("found"))

    def add(state: Column, i: Column) -> Column:
        hit, before = F.get("hits", i), F.get("gaps", i)
        begin = state["at"] + F.char_length(before)
        end = begin + F.char_length(hit)
        found = F.struct(begin.alias("start"), end.alias("end"), hit.alias("hit"), F.right(before, F.lit(CONTEXT)).alias("before"),
                         F.left(F.get("gaps", i + 1), F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).cast(f"array<{MATCH}>").alias("found"))

    places = F.when(F.size("hits") > 0, F.sequence(F.lit(0), F.size("hits") - 1)).otherwise(F.array().cast("array<int>"))
    return cut.withColumn(name, F.aggregate(places, start, add, lambda state: state["found"])).drop("searched", "gaps", "hits")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled and its digits added; the sum ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _checks(kind: str, hit: Column) -> Column:
    length = F.char_length(_digits(hit))
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(length.between(16, 19), passes_luhn(_digits(hit))).otherwise(False)
    return length.between(8, PHONE_DIGITS) if kind == "phone" else F.lit(True)


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda span: (span["start"] < end) & (span["end"] > start))


def _features(proposal: Column) -> dict[str, Column]:
    hit = F.regexp_replace(proposal["hit"], COUNTRY_CODE, "")
    return {
        "digits": F.char_length(_digits(hit)),
        "separators": F.char_length(F.regexp_replace(hit, "[A-Za-z0-9]", "")),
        "groups": F.size(F.split(hit, "[^0-9]+")),
        "brackets": hit.contains("("),
        "dots": F.char_length(F.regexp_replace(hit, r"[^.]", "")),
        "at": hit.rlike(r"@|[\[(]at[\])]"),
        "hint": proposal["before"].rlike(HINTS),
    }


def _runs_into_letters(proposal: Column) -> Column:
    """Whether it is part of a longer word or value, or mixes letters and digits unlike an account number."""
    mixed = proposal["hit"].rlike("[A-Za-z][0-9]|[0-9][A-Za-z]") & ~proposal["hit"].rlike(ACCOUNT)
    return proposal["before"].rlike(r"[\p{L}\p{N}_=\"]$") | proposal["after"].rlike(r"^[\p{L}\p{N}_]") | mixed


def _accepted(proposals: DataFrame, precision: float) -> DataFrame:
    """Proposals without a label that the trees accept."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(proposals)
    labelled = rows.where("label is not null").withColumn("held_out", F.pmod(F.xxhash64("text_hash", "start"), F.lit(4)) == 0)
    labelled = saved(labelled.select("features", "label", "held_out"))
    counts = labelled.where("not held_out").agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if min(counts[0] or 0, counts[1] or 0) < MIN_EXAMPLES:
        return rows.where("false")
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=4).fit(labelled.where("not held_out"))
    chance = vector_to_array(F.col("probability"))[1]
    bins = (model.transform(labelled.where("held_out")).groupBy(F.floor(chance * 100).alias("bin"))
            .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("bin")).collect())
    threshold, right, total = 1.01, 0.0, 0
    for row in bins:
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["bin"] / 100
    return model.transform(rows.where("label is null")).where(chance >= max(threshold, 0.5))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      precision: float = PRECISION) -> DataFrame:
    """(doc_id, base, spans) for every row: arrays of (kind, start, end) in code points.

    `base` holds the checked pattern matches, `spans` those and what the trees
    add, both by kind in the order of `KINDS` and then by start. Null texts
    count as empty. With too few examples of either label nothing is added.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    for name, pattern in {**PATTERNS, "proposals": PROPOSALS}.items():
        rows = with_matches(rows, name, pattern)
    found = saved(rows.withColumn("text_hash", F.xxhash64("text")).drop("text"))

    def spans(kind: str, good: bool = True) -> Column:
        return F.filter(kind, lambda m: _checks(kind, m["hit"]) == F.lit(good))

    def named(kind: str) -> Column:
        return F.transform(spans(kind), lambda m: F.struct(F.lit(KINDS.index(kind)).alias("order"), m["start"].alias("start"), m["end"].alias("end")))

    base = found.select("doc_id", "text_hash", F.concat(*(named(kind) for kind in KINDS)).alias("base"), "proposals",
                        F.concat(*(spans(kind, False) for kind in ("ip", "phone")),
                                 F.filter(spans("card", False), lambda m: F.char_length(_digits(m["hit"])) > PHONE_DIGITS)).alias("refuted"))
    proposed = base.where(F.size("proposals") > 0).select("doc_id", "text_hash", "base", "refuted", F.explode("proposals").alias("p"))
    start, end = F.col("p.start"), F.col("p.end")
    label = (F.when(_overlaps(F.col("base"), start, end), 1.0)
             .when(_overlaps(F.filter("refuted", lambda m: F.char_length(_digits(m["hit"])) > 6), start, end)
                   & ~F.col("p.hit").rlike(ACCOUNT) | _runs_into_letters(F.col("p")), 0.0))
    proposals = saved(proposed.select("doc_id", "text_hash", start.alias("start"), end.alias("end"), label.alias("label"),
                                      F.col("p.hit").rlike(ACCOUNT).alias("account"),
                                      *(value.cast("double").alias(name) for name, value in _features(F.col("p")).items())).distinct())
    order = F.when(F.col("at") > 0, KINDS.index("email")).when(F.col("account"), KINDS.index("card")).otherwise(KINDS.index("phone"))
    added = (_accepted(proposals, precision).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct(order.alias("order"), "start", "end")).alias("added")))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<order:int,start:int,end:int>>"))))

    def shown(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.transform(spans, lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    own, more = base.alias("own"), added.alias("more")
    joined = own.join(more, F.col("own.doc_id").eqNullSafe(F.col("more.doc_id")) & (F.col("own.text_hash") == F.col("more.text_hash")), "left")
    return joined.select("own.doc_id", shown(F.col("base")).alias("base"), shown(every).alias("spans"))
