"""Column expressions built from Spark built-ins only, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(order_demand: str | Column = "order_demand") -> Column:
    """A quantity written in parentheses, e.g. ``(40)``, marks a cancelled line."""
    return _col(order_demand).contains("(")


def order_quantity(order_demand: str | Column = "order_demand",
                   strip_parentheses: bool = False) -> Column:
    """Quantity text as a BIGINT; text that is not an integer becomes null.

    Spark's cast already ignores surrounding white space. With
    ``strip_parentheses`` a cancelled ``(40)`` reads as 40. ``try_cast`` keeps
    ANSI mode from failing on text that a later filter removes.
    """
    text = _col(order_demand)
    if strip_parentheses:
        text = F.translate(text, "()", "")
    text = F.trim(text)
    return text.try_cast("bigint")


def parse_order_date(order_date: str | Column = "order_date",
                     fmt: str = "yyyy/M/d") -> Column:
    """Order day text (``2014/7/3``) as a DATE; null or unparseable text gives null.

    A cast reads plain dates several times faster than a pattern, which is left for other text.
    """
    text = _col(order_date)
    by_pattern = F.try_to_date(text, fmt)
    if fmt != "yyyy/M/d":
        return by_pattern
    plain = text.rlike(r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z")
    return F.coalesce(F.when(plain, F.replace(text, F.lit("/"), F.lit("-")).try_cast("date")), by_pattern)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def sample_skewness(c: str | Column) -> Column:
    """Sample-adjusted skewness G = g * sqrt(n(n-1)) / (n-2).

    Spark's ``skewness`` is the population form g = m3 / m2^1.5; the adjusted
    form is null when n < 3 or the values are all equal.
    """
    x = _col(c).cast("double")
    n = F.count(x)
    g = F.skewness(x)
    return F.when((n >= 3) & (F.var_pop(x) > 0),
                  g * F.sqrt(n * (n - 1)) / (n - 2))


def error_metric_aggs(forecast: str | Column = "forecast",
                      actual: str | Column = "actual") -> list[Column]:
    """rows, rmse, mae and bias of forecast - actual, as aggregate columns."""
    e = _col(forecast).cast("double") - _col(actual).cast("double")
    return [
        F.count(e).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
    ]


def nonblank(c: str | Column) -> Column:
    """True when a text value is present and not empty."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)
