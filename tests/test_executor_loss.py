"""Tests that results can be recomputed after executors lose all shuffle output and cached blocks."""

import pytest
from tapeline.plans.catalog import named_queries
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Unregister the executor's shuffle output and drop its cached blocks, as Spark does when an executor fails."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", ["running_vwap", "price_spikes", "price_swings"])
def test_result_is_recomputed_after_executor_loss(spark, odd_market, tiny_slices, name):
    result = named_queries()[name](spark, odd_market)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
