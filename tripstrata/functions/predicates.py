"""Helpers for combining column predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null.

    Unlike with ``dropna``, the optimizer can split this predicate and push the filters on key
    columns below trip deduplication.
    """
    return all_of(F.isnotnull(name) for name in col_names)
