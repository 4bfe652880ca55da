"""Scores from cut points: each input has cuts with points, and the worst points count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

PRESENT = float("inf")


class Cuts:
    """Points of one input column for values beyond each cut.

    `side` tells which values a cut catches: "below" it, "from" it on, or
    "above" it.
    """

    def __init__(self, column: str, side: str, points: Mapping[float, int]):
        self.column, self.side, self.points = column, side, points

    def caught(self) -> list[Column]:
        """The points of each cut where the value is caught, else 0."""
        value = F.col(self.column)
        catches = {"below": value.__lt__, "from": value.__ge__, "above": value.__gt__}[self.side]
        return [F.when(catches(F.lit(cut)), points).otherwise(0) for cut, points in self.points.items()]


def below(column: str, points: Mapping[float, int]) -> Cuts:
    return Cuts(column, "below", points)


def at_least(column: str, points: Mapping[float, int]) -> Cuts:
    return Cuts(column, "from", points)


def above(column: str, points: Mapping[float, int]) -> Cuts:
    return Cuts(column, "above", points)


def worst_points(*inputs: Cuts) -> Column:
    """The highest points that any cut gives, or 0; null when every input is null."""
    caught = [points for cuts in inputs for points in cuts.caught()]
    known = F.coalesce(*(F.col(cuts.column).cast("string") for cuts in inputs)).isNotNull()
    return F.when(known, F.array_max(F.array(*caught))).cast("int")
