"""Test that journal entries persist across runs and are reused only when intact and for an identical task."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from scorewright.runtime import create_small_df
from scorewright.sources.journal import Journal, fingerprint
from scorewright.sources.outputs import Output


def test_task_executes_once_across_runs_unless_journal_entry_is_corrupt(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path))
    task_fn = Mock(side_effect=[0.1, [2, None], "third", "fourth"])
    first_run = Journal(output)
    assert [
        first_run.once({"piece": task_id}, task_fn).result for task_id in (1, 2, 1)
    ] == [0.1, [2, None], 0.1]
    # Deliberately truncate one journal entry to simulate corruption.
    (entry_path,) = (
        path
        for path in (tmp_path / "journal").glob("*.json")
        if "null" in path.read_text()
    )
    entry_path.write_text(entry_path.read_text()[:-3])

    second_run = Journal(output)
    assert [
        second_run.once({"piece": task_id}, task_fn)[1:] for task_id in (1, 2, 3)
    ] == [(0.1, 1), ("third", 2), ("fourth", 2)]
    assert Journal(output).run == Journal(output).run == 3


def test_refresh_rewrites_output_after_source_change_or_failed_write(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    write = Mock()
    assert [Journal(output).refresh("model", source, write) for source in "aaba"] == [
        1,
        1,
        2,
        3,
    ]
    with pytest.raises(OSError, match="stopped"):
        Journal(output).refresh("model", "b", Mock(side_effect=OSError("stopped")))
    assert Journal(output).refresh("model", "a", write) == 5 and write.call_count == 4


def test_fingerprint_ignores_row_order_and_detects_changed_values_and_duplicates(spark):
    rows = [(1, None), (2, 5), (3, 5)]
    variants = [
        rows,
        rows[::-1],
        [(None, 1), *rows[1:]],
        [*rows[:2], (3, 6)],
        rows + rows[:1] * 2,
        [],
    ]
    baseline, *others = (
        fingerprint(create_small_df(spark, data, "a int, b int").repartition(2))
        for data in variants
    )
    assert baseline == others[0] and len(set(others)) == len(others)
