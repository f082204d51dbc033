import os

import pytest


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from haze.session import checkpoint_root, get_session
    session = get_session("local[4]", app_name="haze-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(base_dir: str):
    """An in-process DuckDB connection with the folder's tables as views."""
    import duckdb
    con = duckdb.connect()
    for name in ("aod_daily", "aod_feed", "csv_drops", "country_shapes"):
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
