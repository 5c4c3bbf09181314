"""Small helpers for building expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that later filters and projections reuse its result.

    Catalyst inlines an aliased expression into every pushed-down predicate, which would run a
    parser several times per row. Predicates on a generator's output are not pushed down.
    """
    return explode(array(value))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if every value is null."""
    return coalesce(F.sum(value), lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a small nested value from one literal; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
