"""Rounding and correlation helpers with the numeric rules the scores need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bar for "high" is compared as a double: a rank of exactly 2/3 is high.
TWO_THIRDS = 2 / 3


def round_half_away(col: Column, digits: int = 0) -> Column:
    """Round half away from zero, judged on the stored binary value (up to 3 digits, sizes below 2**23).

    1.825 and 0.075 are stored just below the half and give 1.82 and 0.07. Multiplying a whole double would round that
    difference away, so its leading and trailing bits are scaled apart: both products and their comparison are exact.
    """
    value = col.cast("double")
    size = F.abs(value)
    if digits == 0:
        return F.signum(value) * F.round(size, 0)
    scale = float(10 ** digits)
    leading = F.floor(size * 2.0 ** 20).cast("double") / 2.0 ** 20
    whole = F.floor(leading * scale).cast("double")
    up = (size - leading) * scale >= 0.5 - (leading * scale - whole)
    return F.signum(value) * (whole + up.cast("double")) / scale


def round_quotient(num: Column, den: Column, digits: int) -> Column:
    """num / den of whole numbers (not negative, den above 0), rounded half up on the exact quotient: 23 / 20 gives 1.2."""
    scale = 10 ** digits
    return F.floor(F.try_divide((2 * scale * num + den).cast("decimal(38,0)"), 2 * den)).cast("double") / scale


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation, null with fewer than two rows or a constant column."""
    x, y = x.cast("double"), y.cast("double")
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((n < 2) | constant, F.lit(None).cast("double")).otherwise(value)
