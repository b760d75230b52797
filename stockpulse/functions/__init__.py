"""Column expressions shared by the operators."""

from stockpulse.functions.columns import (
    is_cancelled,
    order_quantity,
    parse_order_date,
    month_start,
    sample_skewness,
    error_metric_aggs,
    nonblank,
)

__all__ = [
    "is_cancelled",
    "order_quantity",
    "parse_order_date",
    "month_start",
    "sample_skewness",
    "error_metric_aggs",
    "nonblank",
]
