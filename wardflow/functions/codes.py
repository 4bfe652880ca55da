"""Code rules compiled to Column predicates.

A rule is text: a plain code such as "410" matches codes starting with it; a
range such as "4254-4259" compares the code's prefix of the bounds' length as
text, bounds included. Comparing text keeps leading zeros and V/E prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def _rule(code: Column, rule: str) -> Column:
    if "-" in rule:
        lo, hi = rule.split("-")
        head = F.substring(code, 1, len(lo))
        return head.between(lo, hi)
    return F.substring(code, 1, len(rule)) == rule


def prefix_match(code: str | Column, rules: Iterable[str]) -> Column:
    """True when the code matches any rule; null codes match nothing."""
    c = F.col(code) if isinstance(code, str) else code
    by_len: dict[int, list[str]] = {}
    terms: list[Column] = []
    for r in rules:
        if "-" in r:
            terms.append(_rule(c, r))
        else:
            by_len.setdefault(len(r), []).append(r)
    for n, codes in sorted(by_len.items()):
        terms.append(F.substring(c, 1, n).isin(codes))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def prefix_match_sql(code: str, rules: Iterable[str]) -> str:
    """The same predicate as SQL text, for reference queries."""
    parts = []
    for r in rules:
        if "-" in r:
            lo, hi = r.split("-")
            parts.append(f"substr({code}, 1, {len(lo)}) BETWEEN '{lo}' AND '{hi}'")
        else:
            parts.append(f"substr({code}, 1, {len(r)}) = '{r}'")
    return "coalesce(" + " OR ".join(parts) + ", false)"


def clean_code(code: str | Column) -> Column:
    """Remove quote characters and surrounding white space from a code."""
    c = F.col(code) if isinstance(code, str) else code
    return F.regexp_replace(F.translate(c, "'\"", ""), r"^\s+|\s+$", "")


CLEAN_CODE_SQL = "regexp_replace(translate({c}, '''\"', ''), '^\\s+|\\s+$', '', 'g')"
