"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid event time: ISO date, a space or a T, then a 24-hour time with seconds.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# Parts of a date layout in ISO order, each with what follows it there.
ISO_PARTS = {"yyyy": "-", "MM": "-", "dd": " ", "HH": ":", "mm": ":", "ss": ""}


def scalar_columns(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a one-row aggregate as scalar-subquery expressions.

    Adding them with ``withColumns`` attaches totals such as an overall mean
    to every row without a join: Spark runs the subquery once and uses its
    result as a constant. No row gives NULLs; more than one row is an error.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return {c: packed[c] for c in one_row.columns}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, low: float | Column | None, high: float | Column | None) -> Column:
    """least(greatest(x, low), high) that keeps NULL as NULL.

    ``greatest`` and ``least`` skip NULL arguments, so an unguarded clip would
    turn a missing value into a bound.
    """
    x = col_(c)
    out = x
    if low is not None:
        out = F.greatest(out, F.lit(low) if not isinstance(low, Column) else low)
    if high is not None:
        out = F.least(out, F.lit(high) if not isinstance(high, Column) else high)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def iso_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (or with a T) to timestamp_ntz; NULL otherwise.

    The pattern guard rejects every other layout; the cast rejects impossible
    calendar values such as February 30.
    """
    text = col_(c)
    parsed = F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    return F.when(text.rlike(ISO_DATETIME_PATTERN), parsed)


def timestamp_in_layout(c: Column | str, layout: str) -> Column:
    """Parse text that fits ``layout`` as a whole to timestamp_ntz; NULL otherwise, and for times that don't exist.

    A layout such as ``dd/MM/yyyy HH:mm`` names its parts ``yyyy MM dd HH mm ss``, each with
    all its digits; all else stands for itself. Parts of the time that it lacks are 0.
    """
    pattern, groups = "", []
    for piece in re.split("(yyyy|MM|dd|HH|mm|ss)", layout):
        if piece in ISO_PARTS:
            groups.append(piece)
            pattern += rf"(\d{{{len(piece)}}})"
        else:
            pattern += re.escape(piece)
    if not {"yyyy", "MM", "dd"} <= set(groups) or len(set(groups)) < len(groups):
        raise ValueError(f"a date layout needs yyyy, MM and dd, and each part once: {layout!r}")
    iso = "".join(f"${groups.index(part) + 1}{end}" if part in groups else f"00{end}" for part, end in ISO_PARTS.items())
    text = col_(c)
    return F.when(text.rlike(f"^{pattern}\\z"), F.regexp_replace(text, f"^{pattern}\\z", iso).try_cast("timestamp_ntz"))


def weekday(date_col: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_(date_col)).cast("int")


def is_weekend(dow: Column | str) -> Column:
    return F.when(col_(dow) >= 5, 1).otherwise(0).cast("int")


def is_holiday_season(month: Column | str) -> Column:
    """1 in November and December."""
    return F.when(col_(month).isin(11, 12), 1).otherwise(0).cast("int")


def log1p(c: Column | str) -> Column:
    return F.log1p(col_(c))


def cyclical(c: Column | str, period: float, offset: float = 0.0) -> tuple[Column, Column]:
    """sin and cos of 2*pi*(x - offset)/period."""
    angle = (col_(c).cast("double") - F.lit(offset)) * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 (ANSI-safe)."""
    return F.try_divide(numerator, denominator)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Deterministic draw in [0, 1) from a seed and key columns.

    It depends only on the values, never on partitioning or row order, so a
    rerun on any cluster layout gives the same draw.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col_(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def snap_index(price: Column | str, low: float, step: float, levels: int) -> Column:
    """Index of the nearest level of a uniform grid; a tie goes to the lower level."""
    raw = F.ceil((col_(price) - F.lit(low)) / F.lit(step) - F.lit(0.5))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(levels - 1)).cast("int")


def grid_price(index: Column | str, low: float, step: float) -> Column:
    return (F.lit(low) + col_(index).cast("double") * F.lit(step)).cast("double")
