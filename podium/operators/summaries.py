"""Distribution summaries: counts, shares, cross-tabs, histograms, densities
and interval estimates of a mean.

All of them reduce the facts with a grouped aggregation first (partial
aggregation on each task, so a heavy key is combined before the shuffle)
and then compute shares or curves on the reduced rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.distributions import t_quantile


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n", drop_null_keys: bool = False) -> DataFrame:
    """Rows per key combination. With ``drop_null_keys`` rows with a null key
    are left out (as a pandas ``groupby`` does)."""
    keys = list(keys)
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(
    df: DataFrame, keys: Sequence[str], value: str, name: str | None = None, drop_null_keys: bool = True
) -> DataFrame:
    """Sum of ``value`` per key combination; a group whose values are all
    missing sums to 0. Rows with a null key are left out unless
    ``drop_null_keys`` is false. Partial sums are combined on each task
    before the shuffle."""
    keys = list(keys)
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).alias(name or value))


def crosstab(
    df: DataFrame, row: str, col: str, col_values: Sequence, names: Sequence[str] | None = None
) -> DataFrame:
    """Two-way count table: one row per ``row`` value present, one count
    column per value in ``col_values`` (0 when absent). Values of ``col``
    outside the list are counted in no column."""
    names = list(names) if names is not None else [str(v) for v in col_values]
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(nm) for v, nm in zip(col_values, names)]
    return df.groupBy(row).agg(*aggs)


def shares(df: DataFrame, a: str, b: str, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Mosaic tiles of ``a`` by ``b``: per present (a, b) pair its count ``n``,
    ``region_share`` (rows of a / all rows), ``won_share_in_region``
    (n / rows of a) and ``joint_share`` (n / all rows), per ``by`` group.

    The counts are aggregated first; the margins are window sums over the
    few resulting rows.
    """
    by = list(by)
    counts = df.groupBy(*by, a, b).agg(F.count(F.lit(1)).alias(name))
    # The group-wide total comes first; its partitioning by the group
    # columns also serves the per-``a`` sums, so they add no shuffle.
    with_total = counts.withColumn("_total", F.sum(name).over(Window.partitionBy(*by)).cast("double"))
    with_a = with_total.withColumn("_of_a", F.sum(name).over(Window.partitionBy(*by, a)).cast("double"))
    return with_a.select(
        *by,
        a,
        b,
        name,
        (F.col("_of_a") / F.col("_total")).alias("region_share"),
        (F.col(name).cast("double") / F.col("_of_a")).alias("won_share_in_region"),
        (F.col(name).cast("double") / F.col("_total")).alias("joint_share"),
    )


def mean_interval(
    df: DataFrame, key: str, value: str | Column, level: float = 0.95
) -> DataFrame:
    """Per key: n, mean of ``value`` and the t interval around it,
    ``mean -/+ t * s / sqrt(n)`` (s with divisor n-1, t with n-1 degrees of
    freedom). Null ends when n = 1; equal to the mean when s = 0."""
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(key).agg(
        F.count(v).alias("n"), F.avg(v).alias("share"), F.stddev_samp(v).alias("_s")
    ).where(F.col("n") > 0)
    n = F.col("n").cast("double")
    with_crit = agg.withColumn("_crit", F.when(F.col("n") > 1, t_quantile(0.5 + level / 2.0, "n - 1")))
    half = F.col("_crit") * F.col("_s") / F.sqrt(n)
    half = F.when(F.col("n") > 1, F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(half))
    return with_crit.select(
        key,
        F.col("n").cast("bigint").alias("n"),
        "share",
        (F.col("share") - half).alias("ci_low"),
        (F.col("share") + half).alias("ci_high"),
    )


def _binomial_percentiles(key: str, seed: int, replicates: int, lower: float, upper: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        lows, highs = [], []
        for salt, n, k in zip(pdf["_seed"], pdf["n"], pdf["_hits"]):
            rng = np.random.default_rng([seed, int(salt) & 0xFFFFFFFF, int(n)])
            draws = rng.binomial(int(n), float(k) / float(n), size=replicates) / float(n)
            lows.append(float(np.percentile(draws, lower)))
            highs.append(float(np.percentile(draws, upper)))
        return pd.DataFrame(
            {
                key: pdf[key],
                "n": pdf["n"].astype("int64"),
                "share": pdf["_hits"].astype("float64") / pdf["n"].astype("float64"),
                "ci_low": lows,
                "ci_high": highs,
            }
        )

    return fit


def bootstrap_share_interval(
    df: DataFrame,
    key: str,
    indicator: str | Column,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Per key: n, the share of rows where the 0/1 ``indicator`` is 1, and a
    percentile bootstrap interval of that share.

    Resampling the key's n rows with replacement and taking the share gives
    a count of ones distributed Binomial(n, share), so each replicate is
    drawn from that distribution directly: the facts are counted once and
    never replicated. The draws are seeded by a hash of the key, so any
    partitioning and any rerun give the same interval. Only one row per key
    reaches Python, in the tasks that counted the keys, and the result comes
    straight from there, so the facts are read once.
    """
    v = F.col(indicator) if isinstance(indicator, str) else indicator
    counts = df.where(v.isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v.cast("bigint")).alias("_hits")
    )
    seeded = counts.withColumn("_seed", F.xxhash64(F.col(key)))
    tail = (1.0 - level) / 2.0 * 100.0
    schema = T.StructType(
        [
            counts.schema[key],
            T.StructField("n", T.LongType()),
            T.StructField("share", T.DoubleType()),
            T.StructField("ci_low", T.DoubleType()),
            T.StructField("ci_high", T.DoubleType()),
        ]
    )
    fit = _binomial_percentiles(key, seed, replicates, tail, 100.0 - tail)
    return seeded.mapInPandas(lambda frames: map(fit, frames), schema)


def _poisson_sums(batches: Iterable[pa.RecordBatch], key: str, seed: int, replicates: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            value, times, salt = (part.column(c).to_numpy() for c in ("_value", "_times", "_salt"))
            weights = np.empty((len(value), replicates + 1))
            weights[:, 0] = times
            for i, (n, own) in enumerate(zip(times, salt.view(np.uint64), strict=True)):
                weights[i, 1:] = np.random.default_rng([seed, int(own)]).poisson(n, replicates)
            keys = part.column(key).dictionary_encode(null_encoding="encode")
            groups, labels = keys.indices.to_numpy(), keys.dictionary
            sums = [(weights[groups == g].sum(axis=0), value[groups == g] @ weights[groups == g]) for g in range(len(labels))]
            columns = [pa.array([s[k].tolist() for s in sums], pa.list_(pa.float64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([labels, *columns], [key, "_weight", "_total"])


def bootstrap_mean_interval(
    df: DataFrame,
    key: str,
    value: str | Column,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Per key: n, the mean of a numeric ``value`` and a percentile bootstrap
    interval around it.

    Instead of drawing rows again, each row gets a Poisson(1) weight per
    replicate, which needs no knowledge of the other rows, so all replicates
    are sums that partitions build on their own. Equal values of a key share
    one draw, the sum of their weights. Draws are seeded by key and value:
    partitioning does not change them. Null values are left out.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    counts = df.select(key, v.alias("_value")).where("_value is not null").groupBy(key, "_value").agg(F.count(F.lit(1)).alias("_times"))
    salted = counts.withColumn("_salt", F.xxhash64(key, "_value"))
    sums = T.ArrayType(T.DoubleType())
    schema = T.StructType([counts.schema[key], T.StructField("_weight", sums), T.StructField("_total", sums)])
    parts = salted.mapInArrow(lambda batches: _poisson_sums(batches, key, seed, replicates), schema)
    # Place 0 holds the rows as they are, the others one replicate each.
    each = parts.select(key, F.posexplode(F.arrays_zip("_weight", "_total")).alias("_place", "_sum"))
    means = each.groupBy(key, "_place").agg(F.sum("_sum._weight").alias("_weight"), F.sum("_sum._total").alias("_total"))
    mean, given = F.try_divide("_total", "_weight"), F.col("_place") == 0
    tail = (1.0 - level) / 2.0
    return means.groupBy(key).agg(
        F.max(F.when(given, F.col("_weight"))).cast("bigint").alias("n"),
        F.max(F.when(given, mean)).alias("mean"),
        F.percentile(F.when(~given, mean), F.lit(tail)).alias("ci_low"),
        F.percentile(F.when(~given, mean), F.lit(1.0 - tail)).alias("ci_high"),
    )


# --------------------------------------------------------------------------
# Histograms and kernel densities
# --------------------------------------------------------------------------


def _long_values(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """(variable, value) rows for the non-null values of each variable."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                for v in variables
            ]
        )
    )
    return df.select(stacked.alias("_p")).select("_p.variable", "_p.value").where(
        F.col("value").isNotNull()
    )


def histogram(df: DataFrame, variables: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Equal-width bin counts per variable, with automatic bin width.

    Width is the smaller of Sturges' ``range / (log2 n + 1)`` and the
    Freedman-Diaconis ``max(2 IQR n^(-1/3), range / (2 sqrt n))`` (Sturges
    alone when the IQR is 0); ``k = max(1, ceil(range / width))`` bins with
    edges ``min + i * range / k``, closed on the left and the last also on
    the right, empty bins included. A constant variable gets one bin
    ``[v - 0.5, v + 0.5]``.

    Quartiles, which only set the width, interpolate linearly between the
    exact neighbours by default. That keeps a variable's distinct values in
    one buffer, which suits reports (one value per country or games). For
    columns of a fact table give ``accuracy``: the quartiles then come from
    mergeable sketches and are values whose rank is off by at most
    ``n / accuracy``. Bin counts are exact either way.

    One row per (variable, bin): ``variable, bin, lower, upper, count``.
    """
    values = _long_values(df, variables)

    def quartile(p: float) -> Column:
        return F.percentile_approx("value", p, accuracy) if accuracy else F.percentile("value", F.lit(p))

    stats = values.groupBy("variable").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        quartile(0.25).alias("_q1"),
        quartile(0.75).alias("_q3"),
    )
    n = F.col("_n").cast("double")
    rng = F.col("_max") - F.col("_min")
    sturges = rng / (F.log2(n) + F.lit(1.0))
    iqr = F.col("_q3") - F.col("_q1")
    fd = F.greatest(F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0)), rng / (F.lit(2.0) * F.sqrt(n)))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(F.try_divide(rng, width)).cast("int"))).otherwise(F.lit(1))
    lo_edge = F.when(rng > 0, F.col("_min")).otherwise(F.col("_min") - F.lit(0.5))
    hi_edge = F.when(rng > 0, F.col("_max")).otherwise(F.col("_max") + F.lit(0.5))
    shape = stats.select(
        "variable", k.alias("_k"), lo_edge.alias("_lo"), hi_edge.alias("_hi")
    )
    bins = shape.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin")
    ).select(
        "variable",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / F.col("_k")).alias("lower"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / F.col("_k")).alias("upper"),
    )
    # Bin of each value: the scaled position, then corrected against the
    # same edge formula so a value on an edge falls in the bin it opens.
    placed = values.join(F.broadcast(shape), "variable", "inner")
    span = F.col("_hi") - F.col("_lo")
    raw = F.floor((F.col("value") - F.col("_lo")) * F.col("_k") / span).cast("int") + 1
    raw = F.least(F.greatest(raw, F.lit(1)), F.col("_k"))
    lower_of = F.col("_lo") + (F.col("_b0") - 1) * span / F.col("_k")
    upper_of = F.col("_lo") + F.col("_b0") * span / F.col("_k")
    fixed = (
        placed.withColumn("_b0", raw)
        .withColumn(
            "bin",
            F.when((F.col("value") < lower_of) & (F.col("_b0") > 1), F.col("_b0") - 1)
            .when((F.col("value") >= upper_of) & (F.col("_b0") < F.col("_k")), F.col("_b0") + 1)
            .otherwise(F.col("_b0")),
        )
    )
    counts = fixed.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("count"))
    return bins.join(counts, ["variable", "bin"], "left").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _binned(values: DataFrame, shape: DataFrame, per_bandwidth: int) -> DataFrame:
    """Values moved to a grid: each is split between the two nodes beside it,
    in proportion to its nearness. ``variable, value, _w`` per node and side."""
    step = F.col("_h") / per_bandwidth
    at = (F.col("value") - F.col("_min")) / step
    cells = (
        values.join(F.broadcast(shape), "variable")
        .select("variable", "_min", step.alias("_step"), F.floor(at).alias("_cell"), (at - F.floor(at)).alias("_right"))
        .groupBy("variable", "_min", "_step", "_cell")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_right").alias("_right"))
    )
    left = F.struct(F.col("_cell").alias("node"), (F.col("_n") - F.col("_right")).alias("w"))
    right = F.struct((F.col("_cell") + 1).alias("node"), F.col("_right").alias("w"))
    nodes = cells.select("variable", "_min", "_step", F.explode(F.array(left, right)).alias("_node"))
    return nodes.select("variable", (F.col("_min") + F.col("_node.node") * F.col("_step")).alias("value"), F.col("_node.w").alias("_w"))


def kernel_density(
    df: DataFrame, variables: Sequence[str], points: int = 200, per_bandwidth: int | None = None
) -> DataFrame:
    """Gaussian kernel density of each variable on an even grid over its range.

    Bandwidth ``h = sd * n^(-1/5)`` (Scott), grid ``min + j * (max - min) /
    (points - 1)``. Variables with fewer than two values or no spread give no
    rows. Each distinct value, weighted by its count, adds its kernel to all
    grid points; the per-grid-point sums are combined by a grouped
    aggregation, so the work is linear in the distinct values and nothing
    pairs values with each other.

    For columns of a fact table give ``per_bandwidth``: the values are first
    counted on a grid with that many nodes per bandwidth, and only the nodes
    add kernels. With ``m`` nodes a density is off by at most
    ``0.05 / (m ** 2 * h)``.

    One row per (variable, j): ``variable, j, x, density``.
    """
    values = _long_values(df, variables)
    stats = values.groupBy("variable").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.stddev_samp("value").alias("_sd"),
    ).where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    shape = stats.select(
        "variable",
        "_n",
        "_min",
        (F.col("_max") - F.col("_min")).alias("_span"),
        (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"),
    )
    if per_bandwidth:
        weighted = _binned(values, shape, per_bandwidth)
    else:
        weighted = values.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_w"))
    spread = weighted.join(F.broadcast(shape), "variable", "inner").select(
        "variable",
        "value",
        "_w",
        "_n",
        "_min",
        "_span",
        "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"),
    )
    last = F.lit(float(points - 1))
    grid_x = F.col("_min") + F.col("j").cast("double") * F.col("_span") / last
    z = (grid_x - F.col("value")) / F.col("_h")
    kernel = F.col("_w") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    summed = spread.groupBy("variable", "j").agg(
        F.sum(kernel).alias("_k"),
        F.first("_n").alias("_n"),
        F.first("_h").alias("_h"),
        F.first("_min").alias("_min"),
        F.first("_span").alias("_span"),
    )
    return summed.select(
        "variable",
        F.col("j").cast("int").alias("j"),
        (F.col("_min") + F.col("j").cast("double") * F.col("_span") / last).alias("x"),
        (F.col("_k") / (F.col("_n").cast("double") * F.col("_h"))).alias("density"),
    )
