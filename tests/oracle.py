"""Run reference SQL on DuckDB over the Parquet tables and compare with Spark."""

import glob
import os

import duckdb
import pandas as pd

from conftest import normalized_rows


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duck(con, sql):
    df = con.execute(sql).fetchdf()
    cols = list(df.columns)
    recs = [
        {c: (None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v)
         for c, v in zip(cols, row)}
        for row in df.itertuples(index=False, name=None)
    ]
    return cols, recs


def assert_same(spark_df, con, sql):
    cols, expect = rows_of_duck(con, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    g = normalized_rows(got, cols)
    e = normalized_rows(expect, cols)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; extra={sorted(gs - es, key=str)[:5]} "
            f"missing={sorted(es - gs, key=str)[:5]}"
        )
