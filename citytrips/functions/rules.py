"""Named validation rules. Each condition is true for failing rows; null counts as a pass."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true. The result is never null."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def first_failed_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule a row fails, or ``default`` if it passes them all."""
    failed_names = [when(is_failed, name) for name, is_failed in rules.items()]
    return coalesce(*failed_names, lit(default))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all rules a row fails, in rule order."""
    return concat_ws(",", *[when(is_failed, name) for name, is_failed in rules.items()])
