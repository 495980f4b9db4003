"""Column expressions for rounding and statistical distributions.

Spark SQL has no normal CDF or Student-t tail. Both are evaluated on the JVM
with Apache Commons Math (shipped with Spark) through ``reflect``. ``reflect``
returns text, cannot sit inside an aggregate and fails on NULL, so these
helpers are applied to already aggregated rows and guard NULL input.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantiles used by the sample-size and power formulas:
# z at 1 - 0.05/2 (two-sided 5% test) and z at 0.8 (80% power).
Z_ALPHA_HALF = 1.959963984540054
Z_POWER = 0.8416212335729143
# Literal multiplier of the 95% confidence interval.
CI_Z = 1.96

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a constant level, folded in as a literal."""
    return NormalDist().inv_cdf(p)


def r2(col: Column) -> Column:
    """Round half to even at two decimals, on the double value (as NumPy does)."""
    return F.rint(col.cast("double") * F.lit(100.0)) / F.lit(100.0)


def _dbl(col: Column) -> Column:
    return col.cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for NULL input."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.reflect(F.lit(_ERF), F.lit("erfc"), _dbl(x)).cast("double"))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x)."""
    return erfc(-_dbl(x) / F.lit(math.sqrt(2.0))) / F.lit(2.0)


def two_sided_normal_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)), computed as erfc(|z| / sqrt 2) to keep tail precision."""
    return erfc(F.abs(_dbl(z)) / F.lit(math.sqrt(2.0)))


def two_sided_t_p(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value I(df / (df + t^2); df / 2, 1 / 2).

    NULL when t or df is NULL; callers decide the degenerate cases.
    """
    t = _dbl(t)
    df = _dbl(df)
    x = df / (df + t * t)
    return F.when(t.isNull() | df.isNull(), F.lit(None).cast("double")).otherwise(
        F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, df / F.lit(2.0), F.lit(0.5)).cast("double"))


def safe_ratio(num: Column, den: Column, when_zero=None) -> Column:
    """num / den as double; ``when_zero`` (default NULL) where den is 0 or NULL."""
    fallback = F.lit(when_zero).cast("double") if when_zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(_dbl(num) / _dbl(den))


def required_sample_size(p: Column, mde: Column | float,
                         z_alpha: float = Z_ALPHA_HALF, z_power: float = Z_POWER) -> Column:
    """Users per group to detect an absolute change ``mde`` from baseline ``p``.

    ceil(((z_alpha sqrt(2p(1-p)) + z_power sqrt(p(1-p) + q(1-q))) / mde)^2), q = p + mde.
    The first term uses the baseline alone. NULL when p is NULL or q > 1.
    """
    mde = F.lit(mde) if not isinstance(mde, Column) else mde
    p = _dbl(p)
    q = p + mde
    base = p * (F.lit(1.0) - p)
    value = F.pow((F.lit(z_alpha) * F.sqrt(F.lit(2.0) * base)
                   + F.lit(z_power) * F.sqrt(base + q * (F.lit(1.0) - q))) / mde, 2)
    return F.when(p.isNull() | (q > 1), F.lit(None).cast("long")).otherwise(F.ceil(value).cast("long"))


def detectable_effect(p: Column, n: Column, z_alpha: float = Z_ALPHA_HALF,
                      z_power: float = Z_POWER) -> Column:
    """Smallest absolute change m in (0, 1-p] whose required sample size is <= n.

    ``required(m) <= n`` is ``g(m) = m sqrt(n) - z_alpha A - z_power sqrt(B(m)) >= 0`` with
    A = sqrt(2p(1-p)) and B(m) = 2p(1-p) + m(1-2p) - m^2. g is convex with g(0) < 0, so it
    crosses zero once; squaring gives a quadratic whose larger root is that crossing. The
    root is nudged up by 1e-9 so the ceiling at the returned value is within budget despite
    rounding. NULL when n is 0, p is NULL or 1, or the root lies beyond 1 - p.
    """
    p = _dbl(p)
    nd = _dbl(n)
    c = p * (F.lit(1.0) - p)
    a_term = F.lit(z_alpha) * F.sqrt(F.lit(2.0) * c)
    z2sq = F.lit(z_power * z_power)
    qa = nd + z2sq
    qb = F.lit(2.0) * F.sqrt(nd) * a_term + z2sq * (F.lit(1.0) - F.lit(2.0) * p)
    qc = a_term * a_term - F.lit(2.0) * z2sq * c
    disc = qb * qb - F.lit(4.0) * qa * qc
    root = (qb + F.sqrt(F.greatest(disc, F.lit(0.0)))) / (F.lit(2.0) * qa) + F.lit(1e-9)
    invalid = p.isNull() | nd.isNull() | (nd <= 0) | (p >= 1) | (disc < 0)
    return F.when(invalid | (root > F.lit(1.0) - p), F.lit(None).cast("double")).otherwise(root)


def power_at(effect: Column, n: Column, z_alpha: float = Z_ALPHA_HALF) -> Column:
    """One-tailed power Phi(effect sqrt(n/2) - z_alpha) at n users per group."""
    return normal_cdf(_dbl(effect) * F.sqrt(_dbl(n) / F.lit(2.0)) - F.lit(z_alpha))


def null_double() -> Column:
    """A typed NULL double literal."""
    return F.lit(None).cast("double")
