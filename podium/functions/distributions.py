"""Probability distributions as Spark SQL expressions.

Spark SQL has no gamma, beta or error function, so tail probabilities and
quantiles are built from higher-order functions (``aggregate`` over a fixed
``sequence``). They run on the JVM next to the aggregated rows they serve
(one row per test, model or year), so no Python worker is involved. Each
function writes SQL text and hands it to Spark once: the expression trees
are large, and parsing them on the JVM is far cheaper than assembling them
node by node from Python.

Arguments are SQL expressions over the input columns (a column name is the
simplest one) or plain numbers.

Methods, all from the numerical literature:

* log-gamma: Lanczos (1964) approximation, g = 7 with nine coefficients,
  with the reflection formula below one half;
* regularized incomplete gamma: power series below ``a + 1`` and the
  continued fraction of Lentz (1976) above it;
* regularized incomplete beta: the modified Lentz continued fraction with
  the usual symmetry switch;
* Student's t quantile: for whole degrees of freedom up to 200, a constant
  table computed once on the driver by safeguarded Newton steps on the
  exact tail; above that, the Cornish-Fisher expansion (Abramowitz and
  Stegun 26.7.5).
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos coefficients for g = 7, n = 9 (as published with the method).
_LANCZOS_G = 7.0
_LANCZOS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)

_TINY = 1e-300
_GAMMA_STEPS = 300
_BETA_STEPS = 200
_SMALL_DF = 200

SqlArg = str | float | int


def _d(x: float) -> str:
    """A double literal."""
    return f"{float(x)!r}D"


def _arg(x: SqlArg) -> str:
    if isinstance(x, str):
        return f"(CAST(({x}) AS DOUBLE))"
    return _d(x)


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` inside ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _lgamma_positive(x: str) -> str:
    z = f"({x} - 1.0D)"
    series = _d(_LANCZOS[0]) + "".join(
        f" + {_d(c)} / ({z} + {_d(i)})" for i, c in enumerate(_LANCZOS[1:], start=1)
    )
    t = f"({z} + {_d(_LANCZOS_G + 0.5)})"
    return f"({_d(0.5 * math.log(2 * math.pi))} + ({z} + 0.5D) * ln({t}) - {t} + ln({series}))"


def lgamma_sql(x: SqlArg) -> str:
    """ln(Gamma(x)) for x > 0."""
    v = "lg_x"
    reflected = f"(ln(pi() / abs(sin(pi() * {v}))) - {_lgamma_positive(f'(1.0D - {v})')})"
    return _let(v, _arg(x), f"(CASE WHEN {v} < 0.5D THEN {reflected} ELSE {_lgamma_positive(v)} END)")


def _gamma_steps(a: str) -> str:
    """Step numbers. Near the median the terms fade like exp(-n * n / (2 * a)),
    so the number needed grows with the square root of ``a``."""
    return f"sequence(1, {_GAMMA_STEPS} + CAST(ceil(10 * sqrt({a})) AS INT))"


def _gamma_p_series(a: str, x: str) -> str:
    """Sum of the power series of the lower regularized gamma (no prefix)."""
    return (
        f"aggregate({_gamma_steps(a)}, "
        f"named_struct('term', 1.0D / {a}, 'total', 1.0D / {a}), "
        f"(gs_acc, gs_n) -> named_struct("
        f"'term', gs_acc.term * {x} / ({a} + CAST(gs_n AS DOUBLE)), "
        f"'total', gs_acc.total + gs_acc.term * {x} / ({a} + CAST(gs_n AS DOUBLE))), "
        f"gs_acc -> gs_acc.total)"
    )


def _gamma_q_fraction(a: str, x: str) -> str:
    """Continued fraction of the upper regularized gamma (no prefix)."""
    b0 = f"({x} + 1.0D - {a})"
    an = f"(-CAST(gf_i AS DOUBLE) * (CAST(gf_i AS DOUBLE) - {a}))"
    d_new = f"try_divide(1.0D, {an} * gf_acc.d + gf_acc.b + 2.0D)"
    c_new = f"(gf_acc.b + 2.0D + try_divide({an}, gf_acc.c))"
    return (
        f"aggregate({_gamma_steps(a)}, "
        f"named_struct('b', {b0}, 'c', {_d(1.0 / _TINY)}, 'd', try_divide(1.0D, {b0}), "
        f"'h', try_divide(1.0D, {b0})), "
        f"(gf_acc, gf_i) -> named_struct('b', gf_acc.b + 2.0D, 'c', {c_new}, 'd', {d_new}, "
        f"'h', gf_acc.h * {d_new} * {c_new}), "
        f"gf_acc -> gf_acc.h)"
    )


def gamma_q_sql(a: SqlArg, x: SqlArg) -> str:
    """Upper regularized incomplete gamma Q(a, x) = Gamma(a, x) / Gamma(a).

    Both methods share the prefix exp(-x) x^a / Gamma(a), computed once.
    """
    a_, x_, pre = "gq_a", "gq_x", "gq_pre"
    body = (
        f"(CASE WHEN {a_} IS NULL OR {x_} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {x_} <= 0.0D THEN 1.0D "
        f"WHEN {x_} < {a_} + 1.0D THEN 1.0D - {pre} * {_gamma_p_series(a_, x_)} "
        f"ELSE {pre} * {_gamma_q_fraction(a_, x_)} END)"
    )
    prefix = f"exp(-{x_} + {a_} * ln({x_}) - {lgamma_sql(a_)})"
    return _let(a_, _arg(a), _let(x_, _arg(x), _let(pre, prefix, body)))


def chi2_sf_sql(statistic: SqlArg, dof: SqlArg) -> str:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    s, k = _arg(statistic), _arg(dof)
    q = gamma_q_sql(f"{k} / 2.0D", f"{s} / 2.0D")
    return (
        f"(CASE WHEN {k} IS NULL OR {s} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {k} <= 0.0D THEN 1.0D ELSE least(1.0D, greatest(0.0D, {q})) END)"
    )


def _beta_passes(a: str, b: str) -> str:
    """The fraction settles after a multiple of the root of its larger parameter."""
    return f"2 * CAST(greatest({_BETA_STEPS}.0D, 5.0D * sqrt(greatest({a}, {b}))) AS INT)"


def _beta_fraction(a: str, b: str, x: str) -> str:
    """Continued fraction of the incomplete beta function (modified Lentz).

    Each pass applies one partial numerator, even and odd ones alternating,
    so every state field refers to the previous state once.
    """
    m = "CAST(ceil(CAST(bf_k AS DOUBLE) / 2.0D) AS DOUBLE)"
    even = f"({m} * ({b} - {m}) * {x} / (({a} - 1.0D + 2.0D * {m}) * ({a} + 2.0D * {m})))"
    odd = f"(-({a} + {m}) * ({a} + {b} + {m}) * {x} / (({a} + 2.0D * {m}) * ({a} + 1.0D + 2.0D * {m})))"
    aa = f"(CASE WHEN bf_k % 2 = 1 THEN {even} ELSE {odd} END)"
    d_new = f"try_divide(1.0D, 1.0D + {aa} * bf_acc.d)"
    c_new = f"(1.0D + try_divide({aa}, bf_acc.c))"
    d0 = f"try_divide(1.0D, 1.0D - ({a} + {b}) * {x} / ({a} + 1.0D))"
    return (
        f"aggregate(sequence(1, {_beta_passes(a, b)}), "
        f"named_struct('c', 1.0D, 'd', {d0}, 'h', {d0}), "
        f"(bf_acc, bf_k) -> named_struct('c', {c_new}, 'd', {d_new}, 'h', bf_acc.h * {d_new} * {c_new}), "
        f"bf_acc -> bf_acc.h)"
    )


def log_beta_sql(a: SqlArg, b: SqlArg) -> str:
    """ln(B(a, b)) = lgamma(a) + lgamma(b) - lgamma(a + b)."""
    a, b = _arg(a), _arg(b)
    return f"({lgamma_sql(a)} + {lgamma_sql(b)} - {lgamma_sql(f'({a} + {b})')})"


def beta_inc_sql(a: SqlArg, b: SqlArg, x: SqlArg, log_beta: str | None = None) -> str:
    """Regularized incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1.

    One continued fraction serves both sides of the usual symmetry switch:
    below ``(a + 1) / (a + b + 2)`` it runs on (a, b, x), above it on
    (b, a, 1 - x) and the result is mirrored. ``log_beta`` may carry a
    precomputed ln(B(a, b)).
    """
    a_, b_, x_, lb, sw = "bi_a", "bi_b", "bi_x", "bi_lb", "bi_sw"
    p_, q_, y_ = "bi_p", "bi_q", "bi_y"
    front = f"exp({a_} * ln({x_}) + {b_} * ln(1.0D - {x_}) - {lb})"
    part = f"({front} * {_beta_fraction(p_, q_, y_)} / {p_})"
    body = (
        f"(CASE WHEN {a_} IS NULL OR {b_} IS NULL OR {x_} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {x_} <= 0.0D THEN 0.0D WHEN {x_} >= 1.0D THEN 1.0D "
        f"WHEN {sw} THEN 1.0D - {part} ELSE {part} END)"
    )
    swapped = _let(
        sw,
        f"({x_} >= ({a_} + 1.0D) / ({a_} + {b_} + 2.0D))",
        _let(
            p_,
            f"(CASE WHEN {sw} THEN {b_} ELSE {a_} END)",
            _let(
                q_,
                f"(CASE WHEN {sw} THEN {a_} ELSE {b_} END)",
                _let(y_, f"(CASE WHEN {sw} THEN 1.0D - {x_} ELSE {x_} END)", body),
            ),
        ),
    )
    log_beta = log_beta if log_beta is not None else log_beta_sql(a_, b_)
    return _let(a_, _arg(a), _let(b_, _arg(b), _let(x_, _arg(x), _let(lb, log_beta, swapped))))


def t_sf_two_sided_sql(t: SqlArg, df: SqlArg) -> str:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    Written as the F(1, df) tail at t squared, so both share one expression.
    """
    t = _arg(t)
    return f_sf_sql(f"{t} * {t}", 1.0, df)


def f_sf_sql(f: SqlArg, d1: SqlArg, d2: SqlArg) -> str:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _arg(f), _arg(d1), _arg(d2)
    inc = beta_inc_sql(f"{d2} / 2.0D", f"{d1} / 2.0D", f"{d2} / ({d2} + {d1} * {f})")
    return (
        f"(CASE WHEN {d1} <= 0.0D OR {d2} <= 0.0D THEN CAST(NULL AS DOUBLE) "
        f"WHEN {f} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {f} <= 0.0D THEN 1.0D ELSE {inc} END)"
    )


def _t_expansion(z: float, df: str) -> str:
    """Cornish-Fisher expansion of the t quantile around the normal one."""
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return (
        f"({_d(z)} + {_d(g1)} / {df} + {_d(g2)} / pow({df}, 2) "
        f"+ {_d(g3)} / pow({df}, 3) + {_d(g4)} / pow({df}, 4))"
    )


def _beta_fraction_py(a: float, b: float, x: float) -> float:
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        for aa in (
            m * (b - m) * x / ((a - 1.0 + 2 * m) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 1.0 + 2 * m)),
        ):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + aa / c
            c = c if abs(c) > _TINY else _TINY
            h *= d * c
        if abs(d * c - 1.0) < 1e-16:
            break
    return h


def _beta_inc_py(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta on the driver, for constant tables."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction_py(a, b, x) / a
    return 1.0 - front * _beta_fraction_py(b, a, 1.0 - x) / b


def _t_upper_py(t: float, df: float) -> float:
    return 0.5 * _beta_inc_py(df / 2.0, 0.5, df / (df + t * t))


def _t_expansion_py(z: float, df: float) -> float:
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return z + g1 / df + g2 / df**2 + g3 / df**3 + g4 / df**4


@lru_cache(maxsize=8)
def _t_quantile_table(upper_tail: float) -> tuple[float, ...]:
    """Upper-tail quantiles of Student's t for 1..200 degrees of freedom.

    Computed once per probability on the driver: Newton steps on the exact
    tail from the expansion's estimate, kept inside a bracket that every
    evaluation narrows (a bisection step replaces any step that leaves it).
    The table is a constant of the expression, not data.
    """
    z = NormalDist().inv_cdf(1.0 - upper_tail)
    out = []
    for df in range(1, _SMALL_DF + 1):
        log_norm = math.lgamma((df + 1) / 2.0) - math.lgamma(df / 2.0) - 0.5 * math.log(df * math.pi)
        lo, hi = 0.0, math.inf
        t = max(_t_expansion_py(z, df), 1e-3)
        for _ in range(200):
            gap = _t_upper_py(t, df) - upper_tail
            if gap > 0:
                lo = t
            else:
                hi = t
            if gap == 0 or (hi < math.inf and hi - lo <= 4e-16 * hi):
                break
            density = math.exp(log_norm - (df + 1) / 2.0 * math.log1p(t * t / df))
            step = t + gap / density
            if not lo < step < hi:
                step = 0.5 * (lo + hi) if hi < math.inf else 2.0 * t
            if abs(step - t) <= 1e-16 * t:
                t = step
                break
            t = step
        out.append(t)
    return tuple(out)


def t_quantile_sql(p: float, df: SqlArg) -> str:
    """Quantile of Student's t at the constant probability ``p``.

    Whole degrees of freedom up to 200 read a table computed from the exact
    distribution; above 200 the Cornish-Fisher expansion is exact to about
    1e-12. Fractional degrees of freedom up to 200 give null.
    """
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie strictly between 0 and 1")
    v = "tq_df"
    upper = 1.0 - p if p >= 0.5 else p
    sign = 1.0 if p >= 0.5 else -1.0
    z = NormalDist().inv_cdf(1.0 - upper)
    table = ", ".join(_d(q) for q in _t_quantile_table(upper))
    body = (
        f"({_d(sign)} * (CASE WHEN {v} IS NULL OR {v} < 1.0D THEN CAST(NULL AS DOUBLE) "
        f"WHEN {v} > {_d(_SMALL_DF)} THEN {_t_expansion(z, v)} "
        f"WHEN {v} = floor({v}) THEN element_at(array({table}), CAST({v} AS INT)) "
        f"ELSE CAST(NULL AS DOUBLE) END))"
    )
    return _let(v, _arg(df), body)


def _plain(x: float) -> str:
    text = repr(float(x))
    return text if "e" in text else text + "e0"


def t_quantile_duckdb_sql(p: float, df: str) -> str:
    """The same quantile as ``t_quantile`` in DuckDB's dialect (same table,
    same expansion), for statements that check the Spark jobs."""
    upper = 1.0 - p if p >= 0.5 else p
    sign = 1.0 if p >= 0.5 else -1.0
    z = NormalDist().inv_cdf(1.0 - upper)
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    v = f"CAST(({df}) AS DOUBLE)"
    expansion = (
        f"({_plain(z)} + {_plain(g1)} / {v} + {_plain(g2)} / pow({v}, 2) "
        f"+ {_plain(g3)} / pow({v}, 3) + {_plain(g4)} / pow({v}, 4))"
    )
    table = ", ".join(_plain(q) for q in _t_quantile_table(upper))
    return (
        f"({_plain(sign)} * (CASE WHEN {v} IS NULL OR {v} < 1 THEN NULL "
        f"WHEN {v} > {_SMALL_DF} THEN {expansion} "
        f"WHEN {v} = floor({v}) THEN ([{table}])[CAST({v} AS INTEGER)] ELSE NULL END))"
    )


def lgamma(x: SqlArg) -> Column:
    return F.expr(lgamma_sql(x))


def gamma_q(a: SqlArg, x: SqlArg) -> Column:
    return F.expr(gamma_q_sql(a, x))


def chi2_sf(statistic: SqlArg, dof: SqlArg) -> Column:
    return F.expr(chi2_sf_sql(statistic, dof))


def beta_inc(a: SqlArg, b: SqlArg, x: SqlArg) -> Column:
    return F.expr(beta_inc_sql(a, b, x))


def t_sf_two_sided(t: SqlArg, df: SqlArg) -> Column:
    return F.expr(t_sf_two_sided_sql(t, df))


def f_sf(f: SqlArg, d1: SqlArg, d2: SqlArg) -> Column:
    return F.expr(f_sf_sql(f, d1, d2))


def t_quantile(p: float, df: SqlArg) -> Column:
    return F.expr(t_quantile_sql(p, df))
