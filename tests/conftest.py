import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from cardledger.session import build_session
from cardledger.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, "cardledger-tests",
                            {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="cardledger-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(base, sql):
    return sorted((tuple(_norm(x) for x in r) for r in duck(base).execute(sql).fetchall()), key=repr)


def assert_same(df, base, sql):
    got = rows_of(df)
    want = sql_rows(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
