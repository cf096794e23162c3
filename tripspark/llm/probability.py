"""Exact probabilities as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def log_factorial(n: Column) -> Column:
    """ln(n!) for n >= 0, by Stirling's series above 8 further factors (relative error under 1e-14)."""
    def series(z: Column) -> Column:
        return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)

    n = n.cast("double")
    product = n + 1
    for i in range(2, 9):
        product = product * (n + i)
    return series(n + 9) - F.log(product)


def log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for k successes in n trials of probability p, for k <= n * p.
    Terms are summed downwards from k; those beyond 12 standard deviations
    lie below the precision of a double."""
    def total(top: Column) -> Column:
        k, n = top["k"], top["n"]
        terms = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 50)
        start = F.exp(log_choose(n, k) + k * math.log(p) + (n - k) * math.log1p(-p))
        step = lambda i: (k - i + 1) * (1 - p) / ((n - k + i) * p)
        return F.aggregate(
            F.sequence(F.lit(0).cast("long"), terms.cast("long")),
            F.struct(start.alias("term"), F.lit(0.0).alias("sum")),
            lambda a, i: F.struct(F.when(i == 0, a["term"]).otherwise(a["term"] * step(i)).alias("term"),
                                  (a["sum"] + F.when(i == 0, a["term"]).otherwise(a["term"] * step(i))).alias("sum")),
            lambda a: a["sum"])

    return let(F.struct(k.cast("double").alias("k"), n.cast("double").alias("n")), total)


def hypergeometric(drawn: Column, marked: Column, total: Column, uniform: Column) -> Column:
    """The number of marked items among ``drawn`` of ``total``, by inversion of
    its distribution at ``uniform`` (in 0..1).  The sum runs over 10 standard
    deviations on either side of the mean."""
    def pick(x: Column) -> Column:
        m, k, n = x["drawn"], x["marked"], x["total"]
        mean = m * k / F.greatest(n, F.lit(1.0))
        reach = 10 * F.sqrt(mean * (n - k) * (n - m)) / F.greatest(n, F.lit(1.0)) + 10
        low = F.greatest(F.lit(0.0), m + k - n, F.floor(mean - reach).cast("double"))
        high = F.least(k, m, F.ceil(mean + reach).cast("double"))
        return let(F.struct(m.alias("m"), k.alias("k"), n.alias("n"), low.alias("low"), high.alias("high")), invert)

    def invert(x: Column) -> Column:
        m, k, n, low = x["m"], x["k"], x["n"], x["low"]
        start = F.exp(log_choose(k, low) + log_choose(n - k, m - low) - log_choose(n, m))
        found = F.aggregate(
            F.sequence(low.cast("long"), x["high"].cast("long")),
            F.struct(start.alias("p"), F.lit(0.0).alias("sum"), low.alias("at")),
            lambda a, i: F.struct(
                (a["p"] * (k - i) * (m - i) / ((i + 1) * (n - k - m + i + 1))).alias("p"),
                (a["sum"] + a["p"]).alias("sum"),
                F.when(a["sum"] + a["p"] < uniform, i + 1.0).otherwise(a["at"]).alias("at")),
            lambda a: a["at"])
        return F.least(found, x["high"]).cast("long")

    return let(F.struct(drawn.cast("double").alias("drawn"), marked.cast("double").alias("marked"),
                        total.cast("double").alias("total")), pick)
