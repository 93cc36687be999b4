"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") and not isinstance(
            s.dropna().iloc[0], str
        ):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(s.dropna().iloc[0], "hour") else pd.to_datetime(s).astype("datetime64[us]")
    return out


def to_pandas(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Multiset equality of rows; floats within ``rtol``; NaN equals NaN."""
    got = _normalise(to_pandas(spark_df))
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if len(got) == 0:
        return
    keys = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])]
    keys += [c for c in got.columns if c not in keys]
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            ga, ea = g.astype(float).to_numpy(), e.astype(float).to_numpy()
            ok = np.isclose(ga, ea, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} differ, first rows {np.flatnonzero(~ok)[:5]}: {ga[~ok][:5]} vs {ea[~ok][:5]}"
        else:
            gs = g.astype(object).where(g.notna(), None).tolist()
            es = e.astype(object).where(e.notna(), None).tolist()
            bad = [i for i, (x, y) in enumerate(zip(gs, es)) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: {len(bad)} differ, e.g. {[(gs[i], es[i]) for i in bad[:3]]}"
