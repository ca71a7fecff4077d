"""Comparison helpers for tests: normalise rows and compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return "|".join(str(x) for x in v)
    if hasattr(v, "tolist"):
        return "|".join(str(x) for x in v.tolist())
    if type(v).__name__ == "NaTType":
        return None
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [
        {k: (float(v) if isinstance(v, decimal.Decimal) else v) for k, v in zip(names, row)}
        for row in cur.fetchall()
    ]
    return rows_of(recs, columns)
