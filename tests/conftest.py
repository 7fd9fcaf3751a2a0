"""Shared fixtures: one Spark session, DuckDB views over the same tables, row-set checks.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets comes from
the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from switchyard.session import build_session

os.environ.setdefault("TZ", "UTC")

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
ODD = os.path.join(DATA, "odd")

TABLES = ("assets", "device_messages", "mv_history", "lv_history", "signal_history",
          "user_actions", "channel_configs", "goods", "shop_orders", "binlog_changes",
          "sync_flows", "app_usage", "documents", "maintenance_log")


@pytest.fixture(scope="session")
def spark():
    extra = {}
    session = build_session("local[4]", shuffle_partitions=4, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="switchyard-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{float(v):.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{round(v, 6):.6f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_canon(x) for x in v]))
    if isinstance(v, dict):
        return (5, repr(sorted((k, _canon(x)) for k, x in v.items())))
    return (6, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int, decimal.Decimal)) and isinstance(b, (float, int, decimal.Decimal)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    return _canon(a) == _canon(b)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, sql_rows, columns=None):
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows vs {len(sql_rows)} in SQL"
    a = sorted(spark_rows, key=lambda r: [_canon(v) for v in r])
    b = sorted(sql_rows, key=lambda r: [_canon(v) for v in r])
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        ok = all(_same(u, v) for u, v in zip(x, y))
        assert ok, f"row differs:\n spark {x}\n sql   {y}\n columns {columns}"


def check_against_sql(spark, job, sql, folder):
    """Run ``job(spark, folder)`` and the reference SQL on the same folder; compare rows."""
    df = job(spark, folder)
    got = rows_of_spark(df)
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == df.columns, f"columns {df.columns} vs SQL {names}"
    assert_same_rows(got, want, df.columns)
    return got
