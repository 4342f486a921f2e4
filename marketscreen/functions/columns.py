"""Helpers for writing column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode,
    get,
    lit,
    transform,
)


def as_column(value: Column | str | int | float) -> Column:
    """Convert ``value`` to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return get(transform(array(value), lambda x: func(x)), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive ``value``.

    The optimizer inlines a regular column's expression into every filter it pushes down, but it
    cannot push a filter through the generator that produces the column.
    """
    return explode(array(value))


def scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold like ``aggregate``, returning an array of every state, starting with ``initial``."""

    def append_state(states: Column, value: Column) -> Column:
        return array_append(states, merge(element_at(states, -1), value))

    return aggregate(values, array(initial), append_state)
