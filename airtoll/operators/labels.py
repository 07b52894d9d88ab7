"""Encode mortality classes as training labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, greatest, least, try_divide

from airtoll.errors import InputError
from airtoll.functions.numbers import all_finite, is_binary, is_finite
from airtoll.functions.text import plain_decimal
from airtoll.operators.joins import lookup_join
from airtoll.operators.ordered import with_position
from airtoll.schema import FEATURES
from airtoll.storage.folders import materialize


@dataclass(frozen=True)
class BinaryClasses:
    """Row counts for classes 0 and 1. The minority class is positive and gets label 1."""

    n_zero: int
    n_one: int

    @property
    def n_rows(self) -> int:
        return self.n_zero + self.n_one

    @property
    def positive_class(self) -> float:
        return 1.0 if self.n_one <= self.n_zero else 0.0

    @property
    def by_label(self) -> tuple[float, float]:
        """The classes indexed by label: the class for label 0, then the class for label 1."""
        return (1.0 - self.positive_class, self.positive_class)

    @property
    def has_both(self) -> bool:
        return self.n_zero > 0 and self.n_one > 0

    def as_labels(self) -> "BinaryClasses":
        """Return the row counts for labels 0 and 1."""
        return BinaryClasses(max(self.n_zero, self.n_one), min(self.n_zero, self.n_one))

    def require_both(self) -> None:
        """Raise ``InputError`` if either class is empty, since a binary classifier needs both."""
        if not self.has_both:
            raise InputError(
                f"both classes are needed, but class 0 has {self.n_zero} usable rows "
                f"and class 1 has {self.n_one}"
            )


def filter_trainable(
    df: DataFrame,
    class_column: str = "mortalityclass",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Keep rows that are valid for binary classification: finite features and class 0 or 1."""
    return df.filter(is_binary(class_column) & all_finite(features))


def _class_sizes(df: DataFrame, class_column: str) -> DataFrame:
    return df.agg(
        count_if(col(class_column) == 0).alias("n_zero"),
        count_if(col(class_column) == 1).alias("n_one"),
    )


def count_classes(df: DataFrame, class_column: str = "mortalityclass") -> BinaryClasses:
    """Count classes 0 and 1 in one pass."""
    return BinaryClasses(*_class_sizes(df, class_column).first())


def label_high_mortality(
    df: DataFrame, class_column: str = "mortalityclass"
) -> DataFrame:
    """Copy the class (0 or 1) to ``label``, regardless of class frequency."""
    return df.withColumn("label", col(class_column))


def label_rarer_class(
    df: DataFrame, class_column: str = "mortalityclass"
) -> tuple[DataFrame, BinaryClasses]:
    """Add ``label`` to rows of classes 0 and 1: 1 for the minority class, or class 1 on a tie.

    Also returns the class counts, which provide the label-to-class mapping.
    """
    class_counts = count_classes(df, class_column)
    is_positive = col(class_column) == class_counts.positive_class
    return df.withColumn("label", is_positive.cast("double")), class_counts


def class_balance(df: DataFrame, class_column: str = "mortalityclass") -> DataFrame:
    """Return one row with the minority class, class counts and both undersampling fractions."""
    n_positive = least("n_zero", "n_one")
    n_negative = greatest("n_zero", "n_one")
    return _class_sizes(df, class_column).select(
        (col("n_one") <= col("n_zero")).cast("double").alias("positive_class"),
        n_negative.alias("n_negative"),
        n_positive.alias("n_positive"),
        (n_positive + n_negative).alias("n_rows"),
        try_divide(n_positive, n_positive + n_negative).alias("minority_share"),
        try_divide(n_positive, n_negative).alias("equal_fraction"),
    )


def build_label_mapping(
    df: DataFrame, class_column: str = "mortalityclass"
) -> DataFrame:
    """Assign each finite class a zero-based ``label`` in descending order of ``n_rows``.

    Ties are broken by the class's decimal string, so 10.0 precedes 2.0, as in MLlib's
    ``StringIndexer``. Unlike ``StringIndexer``, this keeps the mapping in a distributed table.
    """
    counts = df.filter(is_finite(class_column)).groupBy(class_column).count()
    counts = counts.select(
        class_column,
        col("count").alias("n_rows"),
        plain_decimal(col(class_column)).alias("class_text"),
    )
    ranked_df = with_position(counts, [], [desc("n_rows"), "class_text"], "position")
    label = col("position").cast("double").alias("label")
    return materialize(ranked_df.select(label, class_column, "n_rows"))


def attach_labels(
    df: DataFrame,
    mapping: DataFrame,
    keys: Sequence[str],
    class_column: str = "mortalityclass",
) -> DataFrame:
    """Join ``label`` from a ``build_label_mapping`` result, dropping rows with unmapped classes."""
    labels = mapping.select(class_column, "label")
    return lookup_join(df, labels, [class_column], row_id=keys, how="inner")
