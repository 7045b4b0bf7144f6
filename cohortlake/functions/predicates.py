"""Row predicates and code-to-label mappings."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bitwise_not, coalesce, lit, when

from cohortlake.functions import ColumnOrName, as_column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def present(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def keys_equal_without_copartitioning(left: str, right: str) -> Column:
    """Build an equi-join condition on two integer keys that does not leave the output partitioned by them.

    After a join on the raw key, Spark reuses the partitioning for the next aggregation or window, so each key
    stays in a single task. It will not split a skewed partition, because that would require an extra shuffle.
    """
    return bitwise_not(left) == bitwise_not(right)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_marked(flag: ColumnOrName) -> Column:
    """Check whether a warehouse flag is set, i.e. equals ``X``. Never returns null."""
    return as_column(flag).eqNullSafe("X")


def starts_with_any(code: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the code starts with any of the literal prefixes, e.g. to match ICD or ATC hierarchies."""
    return any_of(as_column(code).startswith(prefix) for prefix in prefixes)


def contains_any(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal terms. Case- and accent-sensitive."""
    return any_of(as_column(text).contains(term) for term in terms)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true. Explode it to evaluate all labels in one scan."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def code_categories(
    code: ColumnOrName, prefixes: Mapping[str, Sequence[str]]
) -> Column:
    """Return an array of the categories that match the code by prefix. Categories may overlap."""
    return matching_labels(
        {
            category: starts_with_any(code, prefix_list)
            for category, prefix_list in prefixes.items()
        }
    )


def decode(
    code: ColumnOrName, labels: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a code to its label; unknown and null codes get ``default``."""
    cases = (when(as_column(code) == value, label) for value, label in labels.items())
    return coalesce(*cases, lit(default))


def yes_no(condition: Column) -> Column:
    return when(condition, "Yes").otherwise("No")
