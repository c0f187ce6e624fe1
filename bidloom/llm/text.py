"""Column expressions for text. Words are delimited by spaces, tabs and ASCII line breaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    lit,
    split,
    transform,
)

_WHITESPACE = r"[\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return array_remove(split(or_empty(text), _WHITESPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Used directly inside a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))
