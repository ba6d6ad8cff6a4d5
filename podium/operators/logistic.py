"""Logistic regression by Newton's method on counted rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

#: Normal quantile of a 95% interval.
Z_95 = 1.959964
#: A scaled information matrix of this condition has no unique solution.
SINGULAR = 1e12


def _derivatives(cells: DataFrame, terms: Sequence[Column], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information matrix at ``at``: one aggregate."""
    eta = sum((F.lit(float(b)) * x for b, x in zip(at, terms, strict=True)), F.lit(0.0))
    # Both chances are computed on their own, so that tiny ones keep their digits.
    rows = cells.select(
        "n", "wins", eta.alias("eta"), *[x.alias(f"x{i}") for i, x in enumerate(terms)]
    ).withColumns({"p": 1 / (1 + F.exp(-F.col("eta"))), "q": 1 / (1 + F.exp(F.col("eta")))})
    n, wins, p, q = (F.col(c) for c in ("n", "wins", "p", "q"))
    k = range(len(terms))
    fit = wins * F.col("eta") - n * (F.greatest("eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("eta"))))
    sums = [fit, *((wins * q - (n - wins) * p) * F.col(f"x{i}") for i in k)]
    sums += [n * p * q * F.col(f"x{i}") * F.col(f"x{j}") for i in k for j in k]
    found = np.array(rows.agg(*[F.sum(s) for s in sums]).first(), dtype=float)
    return found[0], found[1 : len(terms) + 1], found[len(terms) + 1 :].reshape(len(terms), -1)


def _maximum(cells: DataFrame, terms: Sequence[Column], steps: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their standard errors; None without a unique finite maximum."""
    at = np.zeros(len(terms))
    best, gradient, information = _derivatives(cells, terms, at)
    for _ in range(steps):
        scale = np.sqrt(np.diag(information))
        if not scale.all() or np.linalg.cond(information / np.outer(scale, scale)) > SINGULAR:
            return None
        step = np.linalg.solve(information, gradient)
        done = bool((np.abs(step) <= 1e-9 * (1 + np.abs(at))).all())
        likelihood, gradient, information = _derivatives(cells, terms, at + step)
        while not done and likelihood < best - 1e-9 * abs(best):
            step = step / 2
            likelihood, gradient, information = _derivatives(cells, terms, at + step)
        at, best = at + step, likelihood
        if done:
            return at, np.sqrt(np.diag(np.linalg.inv(information)))
    # Where some term tells winners apart, its coefficient grows by about one each step.
    return None


def logistic_odds(df: DataFrame, won: str, terms: Sequence[str], steps: int = 40) -> DataFrame:
    """Log odds of ``won`` (boolean) as a linear function of number columns.

    One row per term, ``intercept`` first: ``term``, ``n`` (rows), ``estimate``,
    ``std_error``, ``odds_ratio`` and its 95% interval ``odds_low``,
    ``odds_high``. The rows are counted once per combination of terms; each
    step of the fit is one aggregate over these counts. Without a unique
    finite maximum (a constant or redundant term, or one that tells all
    winners apart) everything but ``n`` is null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cells = df.groupBy(*terms).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(won)).alias("wins")).checkpoint()
    n = cells.agg(F.sum("n")).first()[0] or 0
    found = _maximum(cells, [F.lit(1.0), *(F.col(t).cast("double") for t in terms)], steps) if n else None
    rows = []
    for i, term in enumerate(["intercept", *terms]):
        if found is None:
            rows.append((term, n, *[None] * 5))
        else:
            b, e = float(found[0][i]), float(found[1][i])
            rows.append((term, n, b, e, math.exp(b), math.exp(b - Z_95 * e), math.exp(b + Z_95 * e)))
    return spark.createDataFrame(
        rows, "term string, n long, estimate double, std_error double, odds_ratio double, odds_low double, odds_high double"
    )
