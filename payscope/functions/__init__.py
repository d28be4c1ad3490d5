"""Column expressions shared by the reports."""

from payscope.functions.rules import (
    BROAD,
    PAYOUT,
    STRICT,
    is_success,
    ladder,
    pct_change,
    ratio,
    to_double,
)
from payscope.functions.flags import amount_pattern, time_flag_columns

__all__ = [
    "BROAD",
    "PAYOUT",
    "STRICT",
    "is_success",
    "ladder",
    "pct_change",
    "ratio",
    "to_double",
    "amount_pattern",
    "time_flag_columns",
]
