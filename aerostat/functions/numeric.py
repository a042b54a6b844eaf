"""Arithmetic on delays: null-as-zero, safe division and Python-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitter for doubles (2^27 + 1), used to get the exact product x * 100.
_SPLITTER = 134217729.0
# From 2^46 on, neighbouring doubles are further apart than two places, so rounding gives x itself.
_COARSE = float(2**46)


def delay_or_zero(c: Column | str) -> Column:
    """A null delay becomes 0; negative delays are kept."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def ratio(total: Column | str, n: Column | str) -> Column:
    """Floating-point total / n; null when n is 0 or null."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(n) if isinstance(n, str) else n
    return F.try_divide(t.cast("double"), d.cast("double"))


def round2(c: Column | str) -> Column:
    """Round a double to two places exactly as Python's ``round(x, 2)`` does.

    Python rounds the exact binary value of ``x`` half to even. ``x * 100`` is
    itself rounded, so the rounding error of that product is recovered with
    Dekker's exact multiplication and decides the cases that look like ties.
    Spark's ``round`` (half up on the decimal image) and ``bround`` both differ
    from Python on inputs such as 1/8 or 107/40.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    p = x * F.lit(100.0)
    f = F.floor(p).cast("double")
    big = x * F.lit(_SPLITTER)
    hi = big - (big - x)
    err = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    frac = p - f
    odd = F.pmod(f, F.lit(2.0)) == F.lit(1.0)
    up = (frac > F.lit(0.5)) | (
        (frac == F.lit(0.5)) & ((err > F.lit(0.0)) | ((err == F.lit(0.0)) & odd))
    )
    rounded = (f + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(100.0)
    # Python keeps the sign of a negative value that rounds to zero (-0.0).
    signed = F.when((rounded == F.lit(0.0)) & (x < F.lit(0.0)), F.lit(-0.0)).otherwise(rounded)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(_COARSE)), x).otherwise(signed)
