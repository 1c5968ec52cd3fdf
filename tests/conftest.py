import os
from contextlib import ExitStack, redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from crosstally.operators import encoding, lookups
from crosstally.runtime.session import session_defaults
from tests.awkward import write_edge_case_data
from tests.support import write_data_dir

# Test jobs are too short to benefit from the C2 JIT compiler, so use C1 only.
JVM_OPTIONS = (
    "-Duser.language=de -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession configured to expose results that depend on time zone or locale."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every lookup to use the code path for very large, skewed tables."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(encoding, "INLINE_ENTRIES", 0)


@pytest.fixture
def settings(spark):
    """Yield a function that changes session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(session_defaults(spark, conf))


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the ``path``, ``plan`` and session ``settings`` of each Parquet write in a test."""
    original_parquet = DataFrameWriter.parquet
    calls = []

    def record_write(writer, path, **options):
        with redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        calls.append(
            SimpleNamespace(path=path, plan=plan.getvalue(), settings=spark.conf.getAll)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls
