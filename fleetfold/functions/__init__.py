"""Column expressions shared by the operators (all Spark built-ins)."""

from fleetfold.functions.text import (
    PLACEHOLDER,
    blank,
    is_missing,
    list_items,
    missing_to_null,
    normalize_cell,
    strip_chars,
    strip_ws,
    to_number,
)

__all__ = [
    "PLACEHOLDER",
    "blank",
    "is_missing",
    "list_items",
    "missing_to_null",
    "normalize_cell",
    "strip_chars",
    "strip_ws",
    "to_number",
]
