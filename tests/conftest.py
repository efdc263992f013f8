import pytest

from tapeline.operators.slices import SLICE_ROWS_SETTING
from tapeline.session import build_session, session_settings
from tests.odd_market import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC time zone to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Treat groups of a few dozen rows as hot keys, so small inputs are sliced and slices span Arrow batches."""
    with session_settings(
        spark,
        {SLICE_ROWS_SETTING: "6", "spark.sql.execution.arrow.maxRecordsPerBatch": "13"},
    ):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    """Run a test both with and without group slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def odd_market(spark, tmp_path_factory) -> str:
    """Return a folder of small tables with a hot symbol and many edge-case rows."""
    folder = tmp_path_factory.mktemp("odd_market")
    write_edge_case_tables(folder)
    return str(folder)
