"""Null handling and small statistical column formulas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c) -> Column:
    """A double column with NaN turned into null, so NaN counts as missing."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where a column is null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The column itself with NaN shown as null (other types unchanged)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return clean_double(name)
    return F.col(name)


def wilson_bounds(successes, trials, z: float = 1.959964) -> tuple[Column, Column]:
    """Lower and upper Wilson (1927) score interval of a binomial rate, clamped to [0, 1]."""
    n = _col(trials).cast("double")
    k = _col(successes).cast("double")
    p = F.try_divide(k, n)
    z2 = F.lit(z * z)
    centre = p + z2 / (F.lit(2.0) * n)
    margin = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + z2 / n
    lower = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (centre - margin) / denom))
    upper = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (centre + margin) / denom))
    return lower, upper


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null if either is constant."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, sxy / denom)


def materialize_columns(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator, so later projections are not merged into earlier ones.

    Catalyst collapses stacked projections by inlining each computed column
    wherever it is used. When a costly column (a parsed cell, a regex test) is
    used several times further up, that repeats the work per use and can make
    the generated code too large to compile; this keeps it computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
