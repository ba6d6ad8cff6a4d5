"""Statistical operators: contingency tests and least-squares lines.

Each operator is a distributed aggregation that returns a DataFrame. The
facts are reduced first (cell counts, or centred sums of squares and
products); the formulas then run on those few rows. Optional ``by`` columns
run one test or fit per group in the same job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.distributions import chi2_sf, f_sf, t_quantile, t_sf_two_sided
from podium.operators.ordering import sorted_parts, squared_changes

SIGNIFICANCE = 0.05


# --------------------------------------------------------------------------
# Contingency tables and Pearson's test of independence
# --------------------------------------------------------------------------


def _levels_literal(values: Sequence) -> Column:
    return F.array(*[F.lit(v) for v in values])


def contingency_cells(
    df: DataFrame,
    row: str,
    col: str,
    by: Sequence[str] = (),
    row_levels: Sequence | None = None,
    col_levels: Sequence | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Observed count for every (row, col) cell of each ``by`` group.

    Cells absent from the data are present with count 0. The levels are the
    values found in the group, or the given ``row_levels`` / ``col_levels``.
    Rows with a null row, column or group value are not counted. If ``df`` is
    counted already, ``weight`` names the column with its counts.

    The facts are reduced to one count per present cell (partially on each
    task). The cells of a group, a number bounded by its levels, are then
    gathered once per group and the full grid is generated from them, so the
    whole table takes two shuffles: the count and the move to its group.
    The result stays partitioned by the group columns.
    """
    by = list(by)
    keep = F.lit(True)
    for c in [row, col, *by]:
        keep = keep & F.col(c).isNotNull()
    observed = df.where(keep).groupBy(*by, row, col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("observed"))
    group = Window.partitionBy(*by)
    present = F.struct(F.struct(F.col(row).alias("r"), F.col(col).alias("c")).alias("k"), F.col("observed").alias("n"))
    gathered = observed.select(
        *by,
        F.collect_list(present).over(group).alias("_cells"),
        F.row_number().over(group.orderBy(row, col)).alias("_first"),
    ).where(F.col("_first") == 1)
    rows = (
        _levels_literal(row_levels)
        if row_levels is not None
        else F.array_sort(F.array_distinct(F.transform("_cells", lambda x: x["k"]["r"])))
    )
    cols = (
        _levels_literal(col_levels)
        if col_levels is not None
        else F.array_sort(F.array_distinct(F.transform("_cells", lambda x: x["k"]["c"])))
    )
    counts = F.map_from_entries(F.transform("_cells", lambda x: F.struct(x["k"], x["n"])))
    grid = gathered.select(*by, counts.alias("_counts"), F.explode(rows).alias(row), cols.alias("_cols")).select(
        *by, "_counts", row, F.explode("_cols").alias(col)
    )
    found = F.try_element_at(F.col("_counts"), F.struct(F.col(row).alias("r"), F.col(col).alias("c")))
    return grid.select(*by, row, col, F.coalesce(found, F.lit(0)).cast("bigint").alias("observed"))


def _cells_with_statistic(
    df: DataFrame,
    row: str,
    col: str,
    by: list[str],
    row_levels: Sequence | None,
    col_levels: Sequence | None,
    correction: bool,
    weight: str | None = None,
) -> DataFrame:
    # The group-wide window comes first: its partitioning by the group
    # columns also serves the row and column margins, so no window below
    # adds a shuffle.
    cells = contingency_cells(df, row, col, by, row_levels, col_levels, weight)
    group = Window.partitionBy(*by)
    with_n = cells.withColumn("_n", F.sum("observed").over(group))
    with_margins = with_n.select(
        "*",
        F.sum("observed").over(Window.partitionBy(*by, row)).alias("_row_total"),
        F.sum("observed").over(Window.partitionBy(*by, col)).alias("_col_total"),
    )
    expected = F.try_divide(
        F.col("_row_total").cast("double") * F.col("_col_total").cast("double"),
        F.col("_n").cast("double"),
    )
    rows_present = F.size(
        F.collect_set(F.when(F.col("_row_total") > 0, F.col(row))).over(group)
    )
    cols_present = F.size(
        F.collect_set(F.when(F.col("_col_total") > 0, F.col(col))).over(group)
    )
    staged = with_margins.select(
        *by,
        row,
        col,
        "observed",
        expected.alias("expected"),
        F.greatest((rows_present - 1) * (cols_present - 1), F.lit(0)).cast("int").alias("dof"),
    )
    k = F.when((F.col("dof") == 1) & F.lit(correction), F.lit(0.5)).otherwise(F.lit(0.0))
    gap = F.greatest(F.abs(F.col("observed") - F.col("expected")) - k, F.lit(0.0))
    contribution = F.when(
        F.col("expected") > 0, F.try_divide(gap * gap, F.col("expected"))
    ).otherwise(F.lit(0.0))
    statistic = F.when(F.col("dof") > 0, F.sum(contribution).over(group)).otherwise(F.lit(0.0))
    return staged.withColumn("chi2", statistic).select(
        *by, row, col, "observed", "expected", "chi2", "dof"
    )


def chi_square_cells(
    df: DataFrame,
    row: str,
    col: str,
    by: Sequence[str] = (),
    row_levels: Sequence | None = None,
    col_levels: Sequence | None = None,
    correction: bool = True,
    alpha: float = SIGNIFICANCE,
    weight: str | None = None,
) -> DataFrame:
    """Pearson's test of independence, one row per cell.

    Columns: ``by``, ``row``, ``col``, ``observed``, ``expected``, ``chi2``,
    ``dof``, ``p_value``, ``reject`` (the last four repeat on every cell of a
    group). ``expected = row total * column total / N``; ``dof = (r-1)(c-1)``
    over the levels whose total is not zero; with ``correction`` and one
    degree of freedom Yates' continuity correction shrinks each ``|O - E|``
    by one half, never below zero. With no degree of freedom the statistic is
    0 and the p-value 1.

    The cell table is tiny (levels times groups), so the margins are window
    sums over it.
    """
    by = list(by)
    cells = _cells_with_statistic(df, row, col, by, row_levels, col_levels, correction, weight)
    return cells.withColumn(
        "p_value", chi2_sf("chi2", "dof")
    ).withColumn("reject", F.col("p_value") < F.lit(alpha))


def chi_square_test(
    df: DataFrame,
    row: str,
    col: str,
    by: Sequence[str] = (),
    row_levels: Sequence | None = None,
    col_levels: Sequence | None = None,
    correction: bool = True,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Pearson's test per group, one row each: ``by``, n, chi2, dof, p_value,
    reject. Same definitions as ``chi_square_cells``; the tail probability
    is evaluated once per group."""
    by = list(by)
    cells = _cells_with_statistic(df, row, col, by, row_levels, col_levels, correction)
    summary = cells.groupBy(*by).agg(
        F.sum("observed").cast("bigint").alias("n"),
        F.max("chi2").alias("chi2"),
        F.max("dof").alias("dof"),
    )
    return summary.withColumn(
        "p_value", chi2_sf("chi2", "dof")
    ).withColumn("reject", F.col("p_value") < F.lit(alpha))


# --------------------------------------------------------------------------
# Least-squares lines
# --------------------------------------------------------------------------


def _moments(y: Column, x: Column, prefix: str) -> list[Column]:
    """Centred sums over the complete (x, y) pairs, in one pass."""
    return [
        F.regr_count(y, x).alias(f"{prefix}n"),
        F.regr_avgx(y, x).alias(f"{prefix}mx"),
        F.regr_avgy(y, x).alias(f"{prefix}my"),
        F.regr_sxx(y, x).alias(f"{prefix}sxx"),
        F.regr_sxy(y, x).alias(f"{prefix}sxy"),
        F.regr_syy(y, x).alias(f"{prefix}syy"),
        F.min(F.when(y.isNotNull(), x)).alias(f"{prefix}least"),
        F.max(F.when(y.isNotNull(), x)).alias(f"{prefix}most"),
    ]


def line_moments(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    log_x: bool = False,
) -> DataFrame:
    """Count, means, centred sums and range of x for each (x, y) pair, one row per pair.

    All pairs share one aggregation pass. With ``log_x`` the fit is on
    ``ln(x)``; pairs with x <= 0 have no logarithm and drop out.
    """
    by = list(by)
    aggs: list[Column] = []
    for i, (x, y) in enumerate(pairs):
        xc = F.col(x).cast("double")
        if log_x:
            xc = F.when(xc > 0, F.ln(xc))
        aggs.extend(_moments(F.col(y).cast("double"), xc, f"_{i}_"))
    wide = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(x).alias("x"),
            F.lit(y).alias("y"),
            *[F.col(f"_{i}_{m}").alias(m) for m in ("n", "mx", "my", "sxx", "sxy", "syy", "least", "most")],
        )
        for i, (x, y) in enumerate(pairs)
    ]
    return wide.select(*by, F.inline(F.array(*structs)))


def _fit_columns() -> dict[str, Column]:
    n = F.col("n")
    sxx, sxy, syy = F.col("sxx"), F.col("sxy"), F.col("syy")
    defined = (n >= 2) & (sxx > 0)
    slope = F.when(defined, F.try_divide(sxy, sxx))
    intercept = F.col("my") - slope * F.col("mx")
    sse = F.greatest(syy - slope * sxy, F.lit(0.0))
    r2 = F.when(defined & (syy > 0), F.lit(1.0) - F.try_divide(sse, syy))
    return {"slope": slope, "intercept": intercept, "sse": sse, "r2": r2}


def fit_lines(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    log_x: bool = False,
) -> DataFrame:
    """Straight-line least-squares fits of y on x for each ``(x, y)`` pair.

    Columns: ``by``, ``x``, ``y``, ``n``, ``slope``, ``intercept``, ``r2``.
    ``n`` counts the pairs with both values present. slope, intercept and
    r2 are null when n < 2 or x is constant; r2 is null when y is constant.
    Centred sums keep the fit exact even when x reaches 1e13.
    """
    fits = _fit_columns()
    return line_moments(df, pairs, by, log_x).select(
        *by,
        "x",
        "y",
        F.col("n").cast("bigint").alias("n"),
        fits["slope"].alias("slope"),
        fits["intercept"].alias("intercept"),
        fits["r2"].alias("r2"),
    )


def ols_fit(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Moments plus the fitted line, residual sum of squares and variance."""
    fits = _fit_columns()
    moments = line_moments(df, [(x, y)], by)
    return moments.select(
        *by,
        "n",
        "mx",
        "my",
        "sxx",
        "sxy",
        "syy",
        fits["slope"].alias("slope"),
        fits["intercept"].alias("intercept"),
        fits["sse"].alias("sse"),
    ).withColumn(
        "s2", F.when(F.col("n") > 2, F.try_divide(F.col("sse"), (F.col("n") - 2).cast("double")))
    )


def ols_coefficients(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Per term (``Intercept`` and ``x``): estimate, std_error, t_value,
    p_value (two-sided, Student's t with n-2 degrees of freedom) and the
    ``level`` confidence interval. Null where undefined (n < 3 or constant x).
    """
    by = list(by)
    fit = ols_fit(df, y, x, by)
    n = F.col("n").cast("double")
    se_slope = F.sqrt(F.try_divide(F.col("s2"), F.col("sxx")))
    se_intercept = F.sqrt(
        F.col("s2") * (F.lit(1.0) / n + F.try_divide(F.col("mx") * F.col("mx"), F.col("sxx")))
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    terms = F.array(
        F.struct(
            F.lit("Intercept").alias("term"),
            F.when(ok, F.col("intercept")).alias("estimate"),
            F.when(ok, se_intercept).alias("std_error"),
        ),
        F.struct(
            F.lit(x).alias("term"),
            F.when(ok, F.col("slope")).alias("estimate"),
            F.when(ok, se_slope).alias("std_error"),
        ),
    )
    rows = fit.select(
        *by,
        "n",
        (F.col("n") - 2).cast("double").alias("_df"),
        F.inline(terms),
    )
    # The critical value depends on the fit only; it is computed on the
    # coefficient rows, two per fit.
    crit = F.when(F.col("n") >= 3, t_quantile(0.5 + level / 2.0, "_df"))
    return (
        rows.withColumn("t_value", F.try_divide(F.col("estimate"), F.col("std_error")))
        .withColumn("_crit", crit)
        .select(
            *by,
            "term",
            "estimate",
            "std_error",
            "t_value",
            t_sf_two_sided("t_value", "_df").alias("p_value"),
            (F.col("estimate") - F.col("_crit") * F.col("std_error")).alias("ci_low"),
            (F.col("estimate") + F.col("_crit") * F.col("std_error")).alias("ci_high"),
        )
    )


def ols_summary(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Model figures: n, df_model, df_resid, r2, adj_r2, f_value, f_p_value,
    log_likelihood, aic, bic (Gaussian likelihood at the fitted variance)."""
    by = list(by)
    fit = ols_fit(df, y, x, by)
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    r2 = F.when(ok & (F.col("syy") > 0), F.lit(1.0) - F.try_divide(F.col("sse"), F.col("syy")))
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * F.try_divide(n - F.lit(1.0), n - F.lit(2.0))
    t_slope = F.try_divide(F.col("slope"), F.sqrt(F.try_divide(F.col("s2"), F.col("sxx"))))
    f_value = F.when(ok, t_slope * t_slope)
    loglik = F.when(
        ok & (F.col("sse") > 0),
        -n / F.lit(2.0) * (F.ln(F.lit(2.0 * math.pi) * F.col("sse") / n) + F.lit(1.0)),
    )
    return (
        fit.withColumn("r2", r2)
        .withColumn("f_value", f_value)
        .withColumn("log_likelihood", loglik)
        .select(
            *by,
            F.col("n").cast("bigint").alias("n"),
            F.lit(1).cast("int").alias("df_model"),
            (F.col("n") - 2).cast("bigint").alias("df_resid"),
            "r2",
            F.when(ok, adj).alias("adj_r2"),
            "f_value",
            f_sf("f_value", 1.0, "n - 2").alias("f_p_value"),
            "log_likelihood",
            (F.lit(4.0) - F.lit(2.0) * F.col("log_likelihood")).alias("aic"),
            (F.lit(2.0) * F.ln(n) - F.lit(2.0) * F.col("log_likelihood")).alias("bic"),
        )
    )


def _let(name: str, value: str, body: str) -> str:
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _skew_test_sql(skew: str, n: str) -> str:
    """D'Agostino's normal approximation for the sample skewness."""
    y = f"({skew} * sqrt(try_divide(({n} + 1) * ({n} + 3), 6.0D * ({n} - 2))))"
    beta2 = (
        f"try_divide(3.0D * ({n} * {n} + 27.0D * {n} - 70.0D) * ({n} + 1) * ({n} + 3), "
        f"({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9))"
    )
    body = (
        "(sk_delta * ln(sk_r + sqrt(sk_r * sk_r + 1.0D)))"
    )
    return _let(
        "sk_y",
        f"(CASE WHEN {y} = 0 THEN 1.0D ELSE {y} END)",
        _let(
            "sk_w2",
            f"(-1.0D + sqrt(2.0D * ({beta2} - 1.0D)))",
            _let(
                "sk_delta",
                "try_divide(1.0D, sqrt(0.5D * ln(sk_w2)))",
                _let("sk_r", "try_divide(sk_y, sqrt(try_divide(2.0D, sk_w2 - 1.0D)))", body),
            ),
        ),
    )


def _kurtosis_test_sql(kurt: str, n: str) -> str:
    """Anscombe and Glynn's normal approximation for the sample kurtosis."""
    mean = f"(3.0D * ({n} - 1) / ({n} + 1))"
    var = f"try_divide(24.0D * {n} * ({n} - 2) * ({n} - 3), ({n} + 1) * ({n} + 1) * ({n} + 3) * ({n} + 5))"
    root_beta1 = (
        f"(6.0D * ({n} * {n} - 5.0D * {n} + 2.0D) / (({n} + 7) * ({n} + 9)) "
        f"* sqrt(try_divide(6.0D * ({n} + 3) * ({n} + 5), {n} * ({n} - 2) * ({n} - 3))))"
    )
    body = (
        "(CASE WHEN ku_den = 0 THEN CAST(NULL AS DOUBLE) ELSE "
        "((1.0D - 2.0D / (9.0D * ku_a)) - signum(ku_den) * pow((1.0D - 2.0D / ku_a) / abs(ku_den), 1.0D / 3.0D))"
        " / sqrt(2.0D / (9.0D * ku_a)) END)"
    )
    return _let(
        "ku_x",
        f"try_divide({kurt} - {mean}, sqrt({var}))",
        _let(
            "ku_b",
            root_beta1,
            _let(
                "ku_a",
                "(6.0D + 8.0D / ku_b * (2.0D / ku_b + sqrt(1.0D + 4.0D / (ku_b * ku_b))))",
                _let("ku_den", "(1.0D + ku_x * sqrt(2.0D / (ku_a - 4.0D)))", body),
            ),
        ),
    )


def ols_diagnostics(
    df: DataFrame, y: str, x: str, order_by: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Residual diagnostics of the least-squares fit of y on x.

    One row per group: n; skew and kurtosis (not excess) of the residuals
    from central moments with divisor n; the D'Agostino-Pearson omnibus
    statistic and its chi-square(2) tail (null below 8 points); Jarque-Bera
    and its tail; Durbin-Watson over the residuals in ``order_by`` order
    (null without an order); the condition number of X'X for columns 1, x.

    The fit is one row per group and joined back to the points. Their order
    runs over parts of the table, of which only the last residual is handed
    on, so neither a group nor the whole table has to fit one task.
    """
    by = list(by)
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    # A struct is equal to another one with nulls in the same places.
    group = F.struct(F.lit(1), *by).alias("_group")
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, group, xd.alias("_x"), yd.alias("_y"), *([F.col(order_by).alias("_o")] if order_by else [])
    )
    fit = points.groupBy("_group").agg(
        F.try_divide(F.regr_sxy("_y", "_x"), F.regr_sxx("_y", "_x")).alias("_b"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
    )
    residual = F.col("_y") - (F.col("_my") - F.col("_b") * F.col("_mx")) - F.col("_b") * F.col("_x")
    fitted = points.join(fit, "_group").withColumn("_e", residual).drop("_b", "_mx", "_my")
    if order_by:
        fitted = sorted_parts(fitted, ["_group", "_o"])
    agg = fitted.groupBy("_group", *by).agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness("_e").alias("skew"),
        (F.kurtosis("_e") + F.lit(3.0)).alias("kurtosis"),
        F.sum(F.col("_e") * F.col("_e")).alias("_ss"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.avg("_x").alias("_mx"),
    )
    if order_by:
        agg = agg.join(squared_changes(fitted, "_e", ["_group"], "_dw_num"), "_group")
    else:
        agg = agg.withColumn("_dw_num", F.lit(None).cast("double"))
    n = F.col("n").cast("double")
    zs = _skew_test_sql("skew", "CAST(n AS DOUBLE)")
    zk = _kurtosis_test_sql("kurtosis", "CAST(n AS DOUBLE)")
    omnibus = F.when(F.col("n") >= 8, F.expr(f"pow({zs}, 2) + pow({zk}, 2)"))
    jb = n / F.lit(6.0) * (F.pow(F.col("skew"), 2) + F.pow(F.col("kurtosis") - F.lit(3.0), 2) / F.lit(4.0))
    sum_x = n * F.col("_mx")
    sum_x2 = F.col("_sxx") + n * F.col("_mx") * F.col("_mx")
    trace = n + sum_x2
    spread = F.sqrt(F.pow(n - sum_x2, 2) + F.lit(4.0) * sum_x * sum_x)
    lam_max = (trace + spread) / F.lit(2.0)
    lam_min = F.try_divide(n * F.col("_sxx"), lam_max)
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        "skew",
        "kurtosis",
        omnibus.alias("omnibus"),
        F.exp(-omnibus / F.lit(2.0)).alias("omnibus_p"),
        jb.alias("jarque_bera"),
        F.exp(-jb / F.lit(2.0)).alias("jb_p"),
        F.try_divide(F.col("_dw_num"), F.col("_ss")).alias("durbin_watson"),
        F.sqrt(F.try_divide(lam_max, lam_min)).alias("cond_no"),
    )


def regression_band(
    df: DataFrame,
    x: str,
    ys: Sequence[str],
    grid_from: float,
    grid_to: float,
    points: int = 100,
    level: float = 0.95,
) -> DataFrame:
    """Fitted line and confidence band of each y on x over a fixed x grid.

    One row per (y, k), k = 0..points-1 and x_k = grid_from + (grid_to -
    grid_from) * k / (points - 1): ``fitted = a + b x`` and ``fitted -/+ t *
    s * sqrt(1/n + (x - mean x)^2 / Sxx)``, t the Student quantile with n-2
    degrees of freedom. Band ends are null below three points.
    """
    moments = line_moments(df, [(x, y) for y in ys])
    bands = _bands(moments, F.lit(float(grid_from)), F.lit(float(grid_to)), points, level)
    return bands.select("y", "k", F.col("x_value").alias("x"), "fitted", "lower", "upper")


def trend_bands(df: DataFrame, pairs: Sequence[tuple[str, str]], points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted line and confidence band of each ``(x, y)`` pair over the range of x.

    Columns ``x``, ``y``, ``k`` (0 to ``points`` - 1), ``x_value``, ``fitted``,
    ``lower`` and ``upper``, as in ``regression_band``. Points without x or y
    don't count; a pair without any point has no rows, and one with constant
    x has no line.
    """
    moments = line_moments(df, pairs).where("n > 0")
    return _bands(moments, F.col("least"), F.col("most"), points, level)


def _bands(moments: DataFrame, grid_from: Column, grid_to: Column, points: int, level: float) -> DataFrame:
    fits = _fit_columns()
    fit = moments.select(
        F.col("x").alias("_x"),
        "y",
        "n",
        "mx",
        "sxx",
        fits["slope"].alias("slope"),
        fits["intercept"].alias("intercept"),
        fits["sse"].alias("sse"),
        grid_from.alias("_from"),
        grid_to.alias("_to"),
    )
    # One critical value per fit, before the grid multiplies the rows.
    fit = fit.withColumn("_crit", F.when(F.col("n") >= 3, t_quantile(0.5 + level / 2.0, "n - 2")))
    grid = fit.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    ).withColumn(
        "x",
        F.col("_from") + (F.col("_to") - F.col("_from")) * F.col("k").cast("double") / F.lit(float(max(points - 1, 1))),
    )
    n = F.col("n").cast("double")
    s = F.sqrt(F.try_divide(F.col("sse"), n - F.lit(2.0)))
    half = F.col("_crit") * s * F.sqrt(
        F.lit(1.0) / n + F.try_divide(F.pow(F.col("x") - F.col("mx"), 2), F.col("sxx"))
    )
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    banded = grid.withColumn("fitted", fitted).withColumn("_half", half)
    return banded.select(
        F.col("_x").alias("x"),
        "y",
        F.col("k").cast("int").alias("k"),
        F.col("x").alias("x_value"),
        "fitted",
        (F.col("fitted") - F.col("_half")).alias("lower"),
        (F.col("fitted") + F.col("_half")).alias("upper"),
    )
