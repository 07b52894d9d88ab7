"""Column expressions for conditional logic and optimizer control."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, when


def first_matching_key(conditions: Mapping[object, Column]) -> Column:
    """Return the key of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, key) for key, condition in conditions.items()])


def pushdown_barrier(value: Column | str) -> Column:
    """Wrap a column to block predicate pushdown. Use at most once per ``select``.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. This re-splits a parsed line for every field, or re-runs the model
    for a score. Filters on a generator's output cannot be pushed below it, so a single-row
    generator ensures the expression is evaluated only once.
    """
    return explode(array(value))
