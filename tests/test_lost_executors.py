"""Tests for executor loss, where Spark reruns some tasks of each stage and reuses the other tasks' shuffle output."""

import pytest

from tests.support import assert_survives_lost_shuffles
from tillhouse.catalog import JOBS


@pytest.mark.parametrize(
    "name",
    [
        "dq_preview_product_rules",
        "dq_inspect_suspect_customers",
        "product_revenue_pareto",
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, sample, name):
    assert_survives_lost_shuffles(spark, lambda: JOBS[name](spark, sample))
