"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    sequence,
    transform,
    translate,
    when,
)

from cohortlake.functions import ColumnOrName, as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def coalesce_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def div(dividend: Column, divisor: int) -> Column:
    """Integer division, exact for all longs."""
    return call_function("div", dividend, lit(divisor))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
