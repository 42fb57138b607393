"""Safe arithmetic and forecast post-processing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN is the missing value on entry; Spark treats NaN as larger than any number, so turn it into NULL."""
    return F.when(~F.isnan(c), c)


def log_transform(c: Column, base: str = "e", inverse: bool = False) -> Column:
    """``ln(1+x)`` or ``log2(1+x)`` and their inverses; the base-2 inverse gives 0 for ``x <= 0``."""
    if base == "e":
        return F.expm1(c) if inverse else F.log1p(c)
    if base == "2":
        if inverse:
            return F.when(c <= 0, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), c) - 1)
        return F.log2(c + 1)
    raise ValueError(f"unknown base {base!r}")


def clip(c: Column, lo: float | None = None, hi: float | None = None, null_as: float | None = None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL unless ``null_as`` is given (``greatest`` alone would drop it)."""
    out = c if null_as is None else F.coalesce(c, F.lit(float(null_as)))
    if lo is not None:
        out = F.when(out < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(float(hi))).otherwise(out)
    return out


def calibrate_forecast(c: Column, factor: float = 1.055, zero_value: float = 300.0) -> Column:
    """Floor at 0 (NULL counts as 0), multiply by ``factor``, then replace exact zeros."""
    scaled = clip(c, lo=0.0, null_as=0.0) * F.lit(factor)
    return F.when(scaled == 0, F.lit(zero_value)).otherwise(scaled)
