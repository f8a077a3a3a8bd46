"""Compare a Spark result with a DuckDB statement over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).value
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    key = lambda r: tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in r)
    return sorted(out, key=key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> list[str]:
    """Differences between two results as readable lines (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"rows {len(spark_pdf)} != {len(duck_pdf)}")
    cols = list(spark_pdf.columns)
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    for ra, rb in zip(a, b):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
