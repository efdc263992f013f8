import pytest

from tapeline.llm.groups import BROADCAST_BYTES_SETTING
from tapeline.session import session_settings
from tests.llm.corpus import make_docs, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return the edge-case documents, read from Parquet, with extra columns that have conflicting names."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(make_docs(spark, make_edge_case_rows())).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return make_docs(spark, [])


@pytest.fixture
def nothing_broadcast(spark):
    """Force large-input query plans on small inputs: salted shuffles and multiple Arrow batches per task."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run a test with both the broadcast (small-input) and shuffle (large-input) plans."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_broadcast")
