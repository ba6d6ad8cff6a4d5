"""Least squares with several predictors, by combined QR factors.

Every task reduces its rows to one triangular factor; factors of factors are
factors of the whole table, so a few small ones are all that is gathered.
Unlike sums of products, factors keep their digits when predictors are nearly
collinear or differ by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.distributions import t_sf_two_sided

INTERCEPT = "Intercept"
#: Tasks that combine the factors of the parts of a table.
COMBINERS = 16
#: Columns, scaled to length 1, count as dependent below this singular value.
DEPENDENT = 1e-10


def _factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factor = None
    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            factor = np.linalg.qr(rows if factor is None else np.vstack((factor, rows)), mode="r")
            names = batch.schema.names
    if factor is not None:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in factor.T], names)


@dataclass
class LinearModel:
    """A fitted model. ``estimates`` gives the unique fitted values, even where
    dependent predictors leave the estimates themselves open."""

    terms: list[str]
    rows: int
    rank: int
    estimates: np.ndarray
    errors: np.ndarray
    unique: np.ndarray
    #: Standard deviation of the residuals; None without spare rows or with an exact fit.
    deviation: float | None

    def fitted(self) -> Column:
        values = [F.lit(1.0), *(F.col(t).cast("double") for t in self.terms[1:])]
        return sum((F.lit(float(b)) * x for b, x in zip(self.estimates, values, strict=True)), F.lit(0.0))

    def coefficients(self, df: DataFrame) -> DataFrame:
        """``term, estimate, std_error, t_value, p_value``; null where a term
        depends on others, and the last three also without a deviation."""
        rows = [
            (t, float(b) if own else None, float(e) if own and self.deviation is not None else None)
            for t, b, e, own in zip(self.terms, self.estimates, self.errors, self.unique, strict=True)
        ]
        table = df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double")
        table = table.withColumn("t_value", F.try_divide("estimate", "std_error"))
        return table.withColumn("p_value", t_sf_two_sided("t_value", float(max(self.rows - self.rank, 1))))


def fit_linear_model(df: DataFrame, y: str, x: Sequence[str]) -> LinearModel:
    """Explain ``y`` by an intercept and the columns ``x`` together.

    Rows with a null among these columns take no part. Another unit of a
    predictor changes neither the fitted values nor which terms are unique.
    """
    columns = {INTERCEPT: F.lit(1.0), **{c: F.col(c).cast("double") for c in [*x, y]}}
    rows = df.dropna(subset=[*x, y]).select(*[c.alias(f"c{i}") for i, c in enumerate(columns.values())])
    schema = ", ".join(f"c{i} double" for i in range(len(columns)))
    parts = rows.mapInArrow(_factors, schema).repartition(COMBINERS).mapInArrow(_factors, schema)
    found = np.array([tuple(r) for r in parts.collect()], dtype=float).reshape(-1, len(columns))
    # The intercept's column has length sqrt(n).
    n = round(float((found[:, 0] ** 2).sum()))
    factor = np.linalg.qr(np.vstack((found, np.zeros((len(columns), len(columns))))), mode="r")
    left, target = factor[:, :-1], factor[:, -1]
    scale = np.linalg.norm(left, axis=0)
    scale[scale == 0] = 1.0
    u, s, v = np.linalg.svd(left / scale, full_matrices=False)
    kept = s > DEPENDENT * max(s.max(), 1e-300)
    rank = int(kept.sum())
    scaled = v[kept].T @ ((u[:, kept].T @ target) / s[kept])
    left_over = float(np.linalg.norm(target - left / scale @ scaled))
    exact = left_over <= 1e-12 * np.linalg.norm(target)
    deviation = None if n <= rank or exact else left_over / (n - rank) ** 0.5
    errors = (deviation or 0.0) * np.sqrt(((v[kept] / s[kept, None]) ** 2).sum(axis=0)) / scale
    unique = np.abs(v[~kept]).max(axis=0, initial=0.0) < 1e-6
    return LinearModel([INTERCEPT, *x], n, rank, scaled / scale, errors, unique, deviation)
