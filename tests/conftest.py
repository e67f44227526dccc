import os
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


def as_dicts(df, columns=None):
    cols = columns or df.columns
    return [{c: r[c] for c in cols} for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], columns: list[str]):
    """Equal as multisets of tuples over `columns`."""
    a = Counter(tuple(r[c] for c in columns) for r in actual)
    e = Counter(tuple(r[c] for c in columns) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {len(missing)}: {list(missing)[:3]}\nextra {len(extra)}: {list(extra)[:3]}"
