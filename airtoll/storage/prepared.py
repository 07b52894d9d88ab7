"""Read and write the prepared files used as input to the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from airtoll.schema import FEATURES
from airtoll.sources.prepared import LEADING_FIELDS, Layout
from airtoll.storage.folders import writer_for


def _field_names(layout: Layout) -> list[str]:
    unused_fields = [
        f"unused{i}" for i in range(len(LEADING_FIELDS), layout.class_field)
    ]
    return [*LEADING_FIELDS, *unused_fields, layout.class_column]


def _sanitize_field(name: str, layout: Layout) -> Column:
    """Replace separators, quotes and control characters with spaces, as layouts have no quoting."""
    return regexp_replace(name, rf'[{layout.separator}"\x00-\x1f]', " ")


def write_prepared(
    labelled_df: DataFrame, layout: Layout, folder: str, overwrite: bool = False
) -> None:
    """Write labelled records in the given layout, with headers, partitioned by ``cause``."""
    column_exprs = {
        **{name: col(name) for name in ("county_id", "yr", "dayswithaqi", *FEATURES)},
        "state": _sanitize_field("state_name", layout),
        "county": _sanitize_field("county_name", layout),
        "rate": col("mortality_rate"),
        layout.class_column: col("mortalityclass").cast("int"),
    }
    fields = [
        column_exprs.get(name, lit("")).alias(name) for name in _field_names(layout)
    ]
    writer_for(labelled_df.select(*fields, "cause"), folder, overwrite).partitionBy(
        "cause"
    ).save(format="csv", sep=layout.separator, header=True, emptyValue="")


def read_prepared(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read all fields written by ``write_prepared``, including the ``cause`` partition column."""
    column_types = {
        "county_id": "bigint",
        "yr": "int",
        "state": "string",
        "county": "string",
    }
    fields_ddl = ", ".join(
        f"{name} {column_types.get(name, 'double')}" for name in _field_names(layout)
    )
    return spark.read.csv(
        folder, f"{fields_ddl}, cause string", sep=layout.separator, header=True
    )
