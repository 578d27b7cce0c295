"""Queries against their reference SQL run in DuckDB over the same stored tables."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from signalyard.plans import jobs
from signalyard.sql import oracle_queries

TABLES = ["organizations", "users", "product_events", "pipelines", "signal_weights", "pqa_outcomes"]


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            out[c] = (s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s).astype(str)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v)
    return out


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _norm(con.execute(oracle_queries()[name]).df())
    got = _norm(getattr(jobs, name)(spark, folder).toPandas())[list(want.columns)]
    keys = [c for c in want.columns if not pd.api.types.is_float_dtype(want[c])]
    want = want.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    got = got.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    assert len(got) == len(want)
    for c in want.columns:
        if pd.api.types.is_float_dtype(want[c]):
            assert ((got[c] - want[c]).abs().fillna(0) <= 1e-9).all(), c
        else:
            assert (got[c].astype(str) == want[c].astype(str)).all(), c
