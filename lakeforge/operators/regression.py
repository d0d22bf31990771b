"""Ordinary least squares with standard errors, from sums that Spark computes in one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _inverse(matrix: list[list[Fraction]], names: Sequence[str]) -> list[list[Fraction]]:
    """The exact inverse; raises if a term depends on those before it."""
    size = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(size))] for i, row in enumerate(matrix)]
    for i in range(size):
        # The sums of squares and products of independent terms have a positive pivot at every step.
        if not rows[i][i]:
            raise ValueError(f"the term {names[i]!r} depends linearly on {', '.join(names[:i]) or 'nothing: it is 0'}")
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for j in range(size):
            if j != i and rows[j][i]:
                factor = rows[j][i]
                rows[j] = [a - factor * b for a, b in zip(rows[j], rows[i])]
    return [row[size:] for row in rows]


def least_squares(df: DataFrame, target: str, terms: Sequence[str], group: str) -> list[tuple[str, float, float | None, int]]:
    """Regress ``target`` on an intercept, the integer columns ``terms`` and a 0/1 term per value of ``group`` but the
    smallest, named ``<group>_<value>``. Returns (term, coefficient, standard error, rows) for each term.

    ``group`` is an integer column with few values; no column holds NULLs. Linearly dependent terms raise a ValueError.
    The standard error is None when there are no more rows than terms.

    Each group contributes one row of sums, so what reaches the driver has the size of the group list. All sums are
    exact (``target`` counts with ten decimals), and so are the solution and the test for dependent terms: the result
    depends neither on the order of the rows nor on how alike the terms are.
    """
    columns = {"one": F.lit(1).cast("decimal(6,0)"), **{t: F.col(t).cast("decimal(6,0)") for t in terms},
               "target": F.col(target).cast("decimal(13,10)")}
    names = list(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = df.groupBy(group).agg(*(F.sum(columns[a] * columns[b]).alias(f"{a} {b}") for a, b in pairs)).collect()
    if not sums:
        raise ValueError("no rows to estimate from")
    groups = sorted(row[group] for row in sums)
    x = ["intercept", *terms, *(f"{group}_{value}" for value in groups[1:])]

    def of(row, a: str, b: str) -> Fraction:
        return Fraction(row[f"{a} {b}"] if (a, b) in pairs else row[f"{b} {a}"])

    def product(a: str, b: str) -> Fraction:  # of two columns over all rows; a group's own term is 1 in its rows only
        plain = {"intercept": "one", **{t: t for t in terms}, "target": "target"}
        inside = {f"{group}_{value}": value for value in groups[1:]}
        only = {inside[c] for c in (a, b) if c in inside}
        if len(only) == 2:
            return Fraction(0)
        return sum((of(row, plain.get(a, "one"), plain.get(b, "one")) for row in sums if not only or row[group] in only), Fraction(0))

    inverse = _inverse([[product(a, b) for b in x] for a in x], x)
    with_target = [product(a, "target") for a in x]
    weights = [sum((c * v for c, v in zip(row, with_target)), Fraction(0)) for row in inverse]
    rows = int(product("intercept", "intercept"))
    residual = product("target", "target") - sum(w * v for w, v in zip(weights, with_target))
    spread = residual / (rows - len(x)) if rows > len(x) else None
    return [(name, float(w), None if spread is None else math.sqrt(max(spread * inverse[i][i], 0)), rows)
            for i, (name, w) in enumerate(zip(x, weights))]
