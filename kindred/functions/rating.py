"""The two rating rule sets that turn four event counts into a 0..5 rating.

``coded`` is the ladder production ratings have been computed with: a cart add
outranks a purchase, a removal together with exactly two purchases counts like
a cart add, and a lone removal rates 0. ``documented`` is the intended ladder
with the purchase on top. Both are a single CASE expression over V (page views),
A (cart adds), R (cart removals) and P (purchases); the first branch that holds
wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_SETS = ("coded", "documented")


def coded_rating(v: Column, a: Column, r: Column, p: Column) -> Column:
    """Executed rules: A > 0 or (R > 0 and P = 2) -> 4; P > 0 -> 5; R > 0 -> 0;
    V > 1 -> 2; V = 1 -> 1; otherwise 0."""
    return (
        F.when((a > 0) | ((r > 0) & (p == 2)), F.lit(4))
        .when(p > 0, F.lit(5))
        .when(r > 0, F.lit(0))
        .when(v > 1, F.lit(2))
        .when(v == 1, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def documented_rating(v: Column, a: Column, r: Column, p: Column) -> Column:
    """Documented rules: P > 0 -> 5; A > 0 and R > 0 -> 3; A > 0 or R > 0 -> 4;
    V > 1 -> 2; V = 1 -> 1; otherwise 0."""
    return (
        F.when(p > 0, F.lit(5))
        .when((a > 0) & (r > 0), F.lit(3))
        .when((a > 0) | (r > 0), F.lit(4))
        .when(v > 1, F.lit(2))
        .when(v == 1, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def rating_expr(rules: str = "coded") -> Column:
    """Rating over the count columns ``pageview, addToCart, removedFromCart, purchase``."""
    args = (F.col("pageview"), F.col("addToCart"), F.col("removedFromCart"), F.col("purchase"))
    if rules == "coded":
        return coded_rating(*args)
    if rules == "documented":
        return documented_rating(*args)
    raise ValueError(f"rules must be one of {RULE_SETS}, not {rules!r}")
