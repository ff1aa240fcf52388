import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("roadpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="roadpulse-ckpt-"))
    yield session


def duck_connection(folder: str):
    """DuckDB with the landed tables of `folder` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("accident_reports", "csv_lines", "upload_events"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    yield duck_connection(sample_dir())


@pytest.fixture(scope="session")
def duck_odd():
    yield duck_connection(sample_dir("odd"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="roadpulse-test-")
