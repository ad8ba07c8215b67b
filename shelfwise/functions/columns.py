"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when a value counts as missing for its type.

    NULL always counts. Floating columns also count NaN. Text columns also count a
    value that, trimmed, reads as ``NaN`` in any case, since files often carry that
    spelling for a missing number. Other types (dates, booleans, decimals, integers)
    count NULL only: ``isnan`` would reject them.
    """
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.lower(F.trim(c)) == F.lit("nan"))
    return c.isNull()


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point quotient that is NULL when the denominator is 0 or NULL.

    ``try_divide`` keeps this safe under ANSI mode, where ``/`` raises on zero.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def us_state_code(state: Column | str) -> Column:
    """``US-`` followed by the state code as stored; NULL when the code is NULL."""
    col = F.col(state) if isinstance(state, str) else state
    return F.concat(F.lit("US-"), col)


MAX_LONG_DIGITS = 18
HALF = 10**9


def exact_sum(df, name: str) -> Column:
    """Exact sum of a column, of the type that ``sum`` returns.

    Spark sums ``decimal(p, s)`` into ``decimal(p + 10, s)``; past 18 digits every addition
    becomes a BigDecimal operation, several times slower. A decimal of up to 18 digits is
    summed here as two 64-bit integers instead, the quotient and the remainder of its
    unscaled value by 10^9. Neither sum can overflow before billions of rows, and the total
    is put together as a wide decimal. Other types are summed as they are.
    """
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.DecimalType) or dtype.precision > MAX_LONG_DIGITS or dtype.scale > 6:
        return F.sum(name)
    unscaled = f"CAST(`{name}` * {10**dtype.scale} AS BIGINT)"
    high = F.sum(F.expr(f"{unscaled} DIV {HALF}")).cast(T.DecimalType(19, 0))
    low = F.sum(F.expr(f"{unscaled} % {HALF}")).cast(T.DecimalType(19, 0))
    total = high * F.lit(Decimal(HALF)) + low
    return (total * F.lit(Decimal(1).scaleb(-dtype.scale))).cast(T.DecimalType(dtype.precision + 10, dtype.scale))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place, keeping the column order."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
