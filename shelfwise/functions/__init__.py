"""Column expressions used across the operators."""

from shelfwise.functions.columns import (
    exact_sum,
    is_missing,
    ratio,
    us_state_code,
)

__all__ = ["exact_sum", "is_missing", "ratio", "us_state_code"]
