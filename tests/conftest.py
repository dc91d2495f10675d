import os

import duckdb
import pytest

from carestat.session import local_session
from carestat.sources.tables import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.01")
SF_TINY = os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="carestat-tests")


@pytest.fixture(scope="session")
def data_dir():
    return SF_SMALL


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(SF_SMALL, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
