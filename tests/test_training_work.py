"""Test task counts and parallelism when fitting linear models."""

from __future__ import annotations

from dataclasses import replace

import pytest
from scorewright.models.logistic import LogisticSettings
from scorewright.models.training import repartition_into_shards, linear_task_count
from tests.work import counted_work


def test_logistic_iteration_does_not_launch_one_task_per_shard(spark, toy):
    settings = LogisticSettings("l1", max_iter=5)
    sharded_df = repartition_into_shards(toy.rows, ["id"], 40)
    with counted_work(spark) as metrics:
        model = settings.fit(sharded_df)
    # Expect one scan of the shards, then four tasks plus one aggregation task per iteration.
    assert metrics.tasks < 40 + 5 * metrics.jobs
    assert model.coefficients.toArray() == pytest.approx(
        settings.fit(toy.rows).coefficients.toArray()
    )
    assert [linear_task_count(size) for size in (400, 10**6, 10**8)] == [4, 4, 400]
