"""Run the corpus queries' SQL statements in DuckDB."""

import duckdb
import pyarrow as pa


def run_corpus_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))
