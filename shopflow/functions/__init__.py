"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shopflow.functions.text import (
    field,
    fields,
    is_long_text,
    is_money_text,
    long_from_text,
    money_from_text,
    money_text,
)
from shopflow.functions.ranking import with_dense_position

__all__ = [
    "field", "fields", "is_long_text", "is_money_text", "long_from_text",
    "money_from_text", "money_text", "with_dense_position",
]
