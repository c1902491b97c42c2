"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schema import VALID_SCORES

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnLike, den: ColumnLike, *, factor: int = 1, scale: int = 2) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal division keeps a limited number of places and rounds
    there, so rounding its result again can round twice (12.3449999 ->
    12.345000 -> 12.35).  Here the quotient is taken as a whole number with
    an exact remainder, and the remainder decides the last digit.  Returns
    ``decimal(38, scale)``; null when either side is null or ``den`` is 0.

    Both inputs appear several times in the expression, so pass columns or
    aggregates (which Spark evaluates once), not scalar subqueries.
    """
    a = col(num).cast("decimal(38,6)") * F.lit(factor * 10**scale).cast("decimal(20,0)")
    d = F.when(col(den) != 0, col(den).cast("decimal(38,6)"))
    quotient = F.call_function("div", a, d)
    remainder = a - quotient.cast("decimal(20,0)") * d
    step = F.when((a < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    rounded = quotient + F.when(F.abs(remainder) * 2 >= F.abs(d), step).otherwise(F.lit(0))
    unit = F.lit(f"{10 ** -scale:.{scale}f}" if scale else "1").cast(f"decimal({scale + 1},{scale})")
    return (rounded.cast("decimal(38,0)") * unit).cast(f"decimal(38,{scale})")


def month_start(ts: ColumnLike) -> Column:
    """Midnight of the first day of the month, keeping the value zone-free."""
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def calendar_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole calendar days from ``start`` to ``end``, times of day ignored."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def elapsed_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Exact elapsed seconds between two zone-free timestamps, as a double.

    Their difference is an interval, which no session time zone with its clock changes touches.
    """
    return (col(end) - col(start)).cast("interval second").cast("decimal(20,6)").cast("double")


def elapsed_hours(start: ColumnLike, end: ColumnLike) -> Column:
    return elapsed_seconds(start, end) / 3600.0


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    return elapsed_seconds(start, end) / 86400.0


def is_valid_score(score: ColumnLike) -> Column:
    """True exactly for the one-character scores '1' to '5'; null scores are invalid."""
    return F.coalesce(col(score).isin(*VALID_SCORES), F.lit(False))


def score_value(score: ColumnLike) -> Column:
    """The numeric score of a valid review, else null (never raises on junk)."""
    return F.when(is_valid_score(score), col(score).cast("int"))


def item_value(price: ColumnLike = "price", freight: ColumnLike = "freight_val") -> Column:
    """Price plus freight; null when either is null."""
    return col(price) + col(freight)


def pearson(y: ColumnLike, x: ColumnLike) -> Column:
    """Pearson's r over non-null pairs; null for fewer than two pairs or a constant side."""
    sxy = F.regr_sxy(col(y), col(x))
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def haversine_km(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * 6371.0 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def mean_double(num: ColumnLike, den: ColumnLike) -> Column:
    """Unrounded ``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def fits_type(text: ColumnLike, dtype: T.DataType) -> Column:
    """Whether a text is a value of ``dtype`` as it stands; null for a null text.

    Nothing may have to be rounded, cut, trimmed or guessed: whole numbers have
    digits only, decimals no more places than declared (zeros aside), and times
    a date and a time of day.
    """
    if isinstance(dtype, T.DecimalType):
        form = rf"[+-]?\d+(\.\d{{1,{dtype.scale}}}0*)?" if dtype.scale else r"[+-]?\d+(\.0+)?"
    elif isinstance(dtype, T.IntegralType):
        form = r"[+-]?\d+"
    elif isinstance(dtype, T.TimestampNTZType):
        form = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
    else:
        raise TypeError(f"no text form is declared for {dtype.simpleString()}")
    fits = col(text).rlike(rf"\A{form}\z") & col(text).try_cast(dtype).isNotNull()
    return F.when(col(text).isNotNull(), fits)
