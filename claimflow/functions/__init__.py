"""Column expressions: presence checks, exact price parsing and rounding."""

from claimflow.functions.fields import (
    AMOUNT_TYPE,
    PLAIN_DECIMAL,
    PRICE_TYPE,
    all_present,
    exact_mean,
    hours_between,
    is_plain_decimal,
    is_present,
    missing_fields,
    missing_from_map,
    null_if_empty,
    parse_number,
    parse_price,
    parse_timestamp,
    price_or_zero,
    round_money,
)

__all__ = [
    "AMOUNT_TYPE",
    "PLAIN_DECIMAL",
    "PRICE_TYPE",
    "all_present",
    "exact_mean",
    "hours_between",
    "is_plain_decimal",
    "is_present",
    "missing_fields",
    "missing_from_map",
    "null_if_empty",
    "parse_number",
    "parse_price",
    "parse_timestamp",
    "price_or_zero",
    "round_money",
]
