"""Column expressions for finiteness checks, binary labels and numeric parsing."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, coalesce, col, expr, lit, when


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. The result is never null.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that all the given columns are finite. The result is never null."""
    checks = " AND ".join(
        f"abs(`{col_name}`) < double('Infinity')" for col_name in col_names
    )
    return expr(f"coalesce({checks}, false)")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def zero_if_tiny(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to remove rounding noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_binary(col_name: str) -> Column:
    """Check that the column value is a binary label (0 or 1)."""
    return col(col_name).isin(0.0, 1.0)


def row_sum(col_names: Iterable[str]) -> Column:
    """Sum the given columns row-wise, from left to right."""
    return reduce(operator.add, map(col, col_names))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Variance is unreliable here: merging partial aggregates adds rounding noise even for constants.
    """
    return F.min(value) < F.max(value)


def number_field_pattern(separator: str) -> str:
    """Build a regex matching one numeric field followed by the separator or end of input.

    A number has ASCII digits, and may have padding, a sign, a decimal point, an exponent and a
    ``d`` or ``f`` suffix. Text is validated before casting because a cast also accepts
    hexadecimal notation, and incurs the cost of a Java exception on every failure.
    """
    padding = rf"[\x00-\x20&&[^{separator}]]*+"
    number = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[dDfF]?+"
    return rf"(?>[0-9]++{separator}|{padding}{number}{padding}(?:{separator}|\z))"


def parse_doubles(fields: Column) -> Column:
    """Cast an array of numeric strings to doubles. Values that overflow become infinite.

    Casting the whole array compiles to one small loop, whereas a cast per field generates a
    method too large for the JIT.
    """
    return fields.try_cast("array<double>")


def all_elements_finite(values: Column | str) -> Column:
    """Check that an array of doubles has no null, NaN or infinity. The result is never null."""
    # With no common element, arrays_overlap returns null rather than false if any element is null.
    overlaps = arrays_overlap(values, lit([math.nan, math.inf, -math.inf]))
    return overlaps.eqNullSafe(False)


def parse_digits(text: Column, min_digits: int, max_digits: int) -> Column:
    """Parse ``min_digits`` to ``max_digits`` ASCII digits as a long; other text becomes null."""
    return when(text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text).try_cast(
        "long"
    )
