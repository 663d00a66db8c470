"""Column expressions shared by the operators (all Spark built-ins)."""

from ratewise.functions.columns import (
    dot,
    is_valid_review,
    live_at,
    parse_price,
    round4,
    validation_outcome,
)
from ratewise.functions.lists import (
    LIST_SCHEMA,
    items_from_list,
    list_to_json,
    parse_list,
)

__all__ = [
    "LIST_SCHEMA",
    "dot",
    "is_valid_review",
    "items_from_list",
    "list_to_json",
    "live_at",
    "parse_list",
    "parse_price",
    "round4",
    "validation_outcome",
]
