"""DuckDB SQL fragments shared across queries."""

from airtoll.schema import FEATURES
from airtoll.sources.prepared import Layout

FEATURE_LIST = ", ".join(FEATURES)
FEATURES_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURES)

NUMBER_PATTERN = r"[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*"

CONFUSION_COUNTS_SQL = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

RATING_COUNTS_SQL = """
    count(*)::DOUBLE AS dayswithaqi,
    (count(*) FILTER (aqi <= 50))::DOUBLE AS gooddays,
    (count(*) FILTER (aqi BETWEEN 51 AND 100))::DOUBLE AS moderatedays,
    (count(*) FILTER (aqi BETWEEN 101 AND 150))::DOUBLE AS unhealthysensitivedays,
    (count(*) FILTER (aqi BETWEEN 151 AND 200))::DOUBLE AS unhealthydays,
    (count(*) FILTER (aqi BETWEEN 201 AND 300))::DOUBLE AS veryunhealthydays,
    (count(*) FILTER (aqi > 300))::DOUBLE AS hazardousdays,
    max(aqi)::DOUBLE AS maxaqi
"""

TRAINABLE_OBSERVATIONS_SQL = f"""
    SELECT * FROM air_observations WHERE {FEATURES_FINITE} AND mortalityclass IN (0, 1)
"""

CURRENT_OBSERVATIONS_SQL = """
    SELECT * FROM air_observations WHERE county_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY county_id, yr ORDER BY obs_id DESC) = 1
"""

CURRENT_RATES_SQL = """
    SELECT county_id, yr, cause, mortality_rate FROM mortality_rates
    QUALIFY isfinite(mortality_rate) AND row_number() OVER (
        PARTITION BY county_id, yr, cause ORDER BY published_at DESC, record_id DESC) = 1
"""


def feature_values_sql(table: str) -> str:
    """Build SQL that unpivots the feature columns into ``feature`` (name) and ``v`` (value)."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {name} AS v FROM {table}" for name in FEATURES
    )


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null otherwise."""
    value = f"try_cast(regexp_extract({text_expr}, '^{NUMBER_PATTERN}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def split_lines_sql(layout: Layout) -> str:
    """Build SQL that splits a layout's lines into the field list ``f``, skipping file headers."""
    fields = f"string_split(line_text, chr({ord(layout.separator)}))"
    return f"SELECT *, {fields} AS f FROM {layout.name}_lines WHERE line_no <> 1"


def loaded_lines_sql(layout: Layout) -> str:
    """Build SQL that parses a layout's raw lines into typed observations."""
    numeric_fields = layout.number_fields
    return f"""
    SELECT file_name, line_no, county_id, yr, {layout.class_column}, {FEATURE_LIST} FROM (
        SELECT file_name, line_no,
            CASE WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') THEN f[1]::BIGINT END AS county_id,
            CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}') THEN f[2]::INT END AS yr,
            {", ".join(f"{parse_number_sql(f'f[{index + 1}]')} AS {name}" for index, name in numeric_fields.items())}
        FROM ({split_lines_sql(layout)})
    ) WHERE {" AND ".join(f"{name} IS NOT NULL" for name in numeric_fields.values())}
    """


def roc_auc_sql(source_sql: str, groups: str) -> str:
    """Build SQL for per-group ``label`` counts and ROC AUC, using mid-ranks of ``score``."""
    return f"""
    SELECT {groups}, n_positive, n_negative,
        (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT {groups},
            count(*) FILTER (label = 1) AS n_positive,
            count(*) FILTER (label = 0) AS n_negative,
            sum(mid_rank) FILTER (label = 1) AS rank_sum
        FROM (
            SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY score)
                + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2 AS mid_rank
            FROM ({source_sql})
        ) GROUP BY {groups}
    )
    """
