"""Small tables for tests of the corpus operators."""

import duckdb
import pandas as pd


def write_tables(spark, folder, **tables):
    """Write each ``name=(rows, schema)`` as a table of a data folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def duck_folder(folder: str, names: list[str], sql: str) -> pd.DataFrame:
    """The result of a DuckDB statement over tables written by :func:`write_tables`."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet/*.parquet'")
    return con.execute(sql).df()
