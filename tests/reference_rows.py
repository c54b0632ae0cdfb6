"""Comparing a job with the SQL that states its result."""

import os

import duckdb

from tastemap import sqlref

TABLES = ["ratings_raw", "score_requests", "audience", "factor_models", "user_factors", "item_factors"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_rows(folder: str, name: str, **params):
    con = duck(folder)
    cur = con.execute(sqlref.render(name, **params))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, folder, name, digits=6, **params):
    cols, expected = reference_rows(folder, name, **params)
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert normalise(got, digits) == normalise(expected, digits), name
    return len(expected)
