"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from tessera.functions.text import (
    distinct_tokens,
    integer_text,
    tokens,
    tokens_or_empty,
)
from tessera.functions.numeric import sigmoid, stable_unit, stable_bucket

__all__ = [
    "distinct_tokens",
    "integer_text",
    "tokens",
    "tokens_or_empty",
    "sigmoid",
    "stable_unit",
    "stable_bucket",
]
