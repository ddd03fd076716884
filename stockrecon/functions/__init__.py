"""Column expressions shared by all operators."""

from stockrecon.functions.expressions import (
    ci_key,
    concat_text,
    is_blank,
    is_filled,
    item_number,
    json_text_field,
    latin1_text,
    round3,
    round4,
    rtrim,
    text_eq,
    ymd_date,
    ymd_date_or_blank,
)

__all__ = [
    "ci_key",
    "concat_text",
    "is_blank",
    "is_filled",
    "item_number",
    "json_text_field",
    "latin1_text",
    "round3",
    "round4",
    "rtrim",
    "text_eq",
    "ymd_date",
    "ymd_date_or_blank",
]
