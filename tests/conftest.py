import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session("local[4]", 8, app="quarry-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest shared scale."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, order=None):
    """Collected rows as tuples, sorted for order-free comparison."""
    data = [tuple(r) for r in df.collect()]
    return sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(sql, base_dir, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()
