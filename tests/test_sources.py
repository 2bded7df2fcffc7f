"""Test I/O for input tables, CSV directories, stored tables, databases and scratch space."""

from __future__ import annotations

import uuid
from itertools import cycle, product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.plans.suppliers.names import unpivot_sheet
from scorewright.runtime import create_small_df
from scorewright.sources import folders
from scorewright.sources.csv_files import csv_writer, read_csv
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable, make_upsert_merge
from scorewright.sources.tables import Tables
from tests.support import (
    assert_rows,
    read_csv_rows,
    get_physical_plan,
    collect_sorted_rows,
)

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


def test_csv_round_trips_special_characters(spark, tmp_path):
    alphabet = ',"\\\r\n\t #N\0\ufeff\u3000名\U0001f3e0'
    texts = [
        None,
        *(
            "".join(characters)
            for length in range(5)
            for characters in product(alphabet, repeat=length)
        ),
    ]
    numbers = cycle([None, 0.1 + 0.2, -1 / 365, 5e-324, 1.7976931348623157e308])
    schema = "first string, number double, last string"
    path = str(tmp_path / "texts")
    source_df = create_small_df(
        spark, zip(texts, numbers, reversed(texts), strict=False), schema
    )
    csv_writer(source_df).save(path)
    assert (
        set(collect_sorted_rows(read_csv(spark, path, schema)))
        ^ set(collect_sorted_rows(source_df))
        == set()
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    csv_writer(
        create_small_df(spark, [("a", "b")], "name string, province string")
    ).save(str(tmp_path / "list"))
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, str(tmp_path / "list"), "province string, name string"
        ).collect()


def test_rerun_overwrites_output_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    output = Output(spark, str(tmp_path))
    output.csv(
        "sums",
        create_small_df(spark, [("a", 1), ("b", 2)], KEY_AMOUNT_SCHEMA),
        partition_by=["key"],
    )
    output.csv(
        "sums",
        create_small_df(spark, [("b", 3)], KEY_AMOUNT_SCHEMA),
        partition_by=["key"],
    )
    assert read_csv_rows(tmp_path / "sums") == [{"amount": "3"}]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_output_store_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "sums").write_text("keep me")
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).table("sums", spark.range(1))
    assert (tmp_path / "sums").read_text() == "keep me"


def test_unreadable_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Tables(spark, str(tmp_path)).read("user_accounts")
    (tmp_path / "name_lists.parquet").write_text(
        "a file deliberately corrupted for the test"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Tables(spark, str(tmp_path)).name_lists.collect()
    spark.range(1).write.parquet(str(tmp_path / "user_accounts.parquet"))
    with pytest.raises(ValueError, match="company_id"):
        Tables(spark, str(tmp_path), strict=True).read("user_accounts")


def test_reads_manually_maintained_tables_from_spreadsheet_exports(spark, tmp_path):
    exports = {
        "name_lists": 'list_name,name,note\r\npaid,"甲, Ltd ",NA\r\nrefused,B,"said ""no"""\r\nother,,\r\n',
        "member_id_sheet": "left,right\r\n1,2\r\n,3\r\n",
    }
    for table, text in exports.items():
        (tmp_path / f"{table}.csv").write_bytes(text.encode("utf-8-sig"))
    tables = Tables(spark, str(tmp_path), strict=True)
    assert collect_sorted_rows(tables.name_lists) == [
        ("other", None, None),
        ("paid", "甲, Ltd ", None),
        ("refused", "B", 'said "no"'),
    ]
    assert collect_sorted_rows(unpivot_sheet(tables.member_sheet)) == [
        ("left", 1),
        ("right", 2),
        ("right", 3),
    ]


def add_up(versions):
    return versions.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_upsert_keeps_latest_value_even_if_null(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, make_upsert_merge("key")
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_small_df(spark, [("a", 1), ("b", 2)], KEY_AMOUNT_SCHEMA))
    table.upsert(create_small_df(spark, [("b", None), ("c", 3)], KEY_AMOUNT_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]


def test_named_batch_is_idempotent_across_compactions_and_restarts(spark, tmp_path):
    for batch in ["one", "two", "one", "three", "four", "two"]:
        table = StoredTable(
            spark, str(tmp_path), KEY_AMOUNT_SCHEMA, add_up, compact_after=2
        )
        table.upsert(create_small_df(spark, [("a", 1)], KEY_AMOUNT_SCHEMA), batch)
    assert collect_sorted_rows(table.read()) == [("a", 4)]
    table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 4)]
    assert "Exchange" not in get_physical_plan(table.read())
    (live_dir,) = set(map(str, (tmp_path / "data").iterdir())) - set(table.superseded())
    assert collect_sorted_rows(
        spark.read.parquet(live_dir).select("key", "amount")
    ) == [("a", 4)]


def test_concurrently_written_batches_apply_in_order_exactly_once(spark, tmp_path):
    schema = "key string, value int"

    def open_table() -> StoredTable:
        return StoredTable(
            spark, str(tmp_path), schema, make_upsert_merge("key"), compact_after=3
        )

    def make_batches(*batch_ids: int) -> dict:
        return {
            f"batch-{n}": create_small_df(
                spark, [("shared", n), (f"own {n}", n)], schema
            )
            for n in batch_ids
        }

    open_table().upsert_all(make_batches(3, 1, 2))
    assert_rows(
        open_table().read(), [("shared", 2), ("own 1", 1), ("own 2", 2), ("own 3", 3)]
    )
    open_table().upsert_all(make_batches(0, 3))
    assert_rows(
        open_table().read(), [("shared", 0), *((f"own {n}", n) for n in range(4))]
    )
    assert len(open_table().superseded()) == 4


def test_append_only_table_uses_tiered_compaction(spark, tmp_path):
    live_dir_counts = []
    for batch_id in [*range(10), 4]:
        table = StoredTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, compact_after=3)
        table.upsert(
            create_small_df(spark, [("a", batch_id)], KEY_AMOUNT_SCHEMA),
            f"batch-{batch_id}",
        )
        live_dir_counts.append(
            len(list((tmp_path / "data").iterdir())) - len(table.superseded())
        )
    assert live_dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2]
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(10)
    ]


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    StoredTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, add_up).upsert(
        create_small_df(spark, [("a", 1)], KEY_AMOUNT_SCHEMA), "first"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "publish_text", Mock(side_effect=OSError("stopped")))
        StoredTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, add_up).upsert(
            create_small_df(spark, [("a", 10)], KEY_AMOUNT_SCHEMA), "second"
        )

    reopened_table = StoredTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, add_up)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 1)]
    reopened_table.upsert(
        create_small_df(spark, [("a", 10)], KEY_AMOUNT_SCHEMA), "second"
    )
    assert collect_sorted_rows(reopened_table.read()) == [("a", 11)]


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    assert (
        runtime.get_scratch_dir(make_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    assert Path(runtime.get_scratch_dir(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_dir(make_mock_session("yarn", None))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_together(
        spark, [spark.range(size).count for size in range(12)]
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        runtime.run_together(spark, [spark.range(1).count, lambda: 1 / 0])


def test_session_defaults_keep_existing_config_and_are_unset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "7"}
    with runtime.session_defaults(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["8", "7"]
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_scratch_tables_retain_only_latest_iteration(spark):
    def list_scratch_tables() -> set[Path]:
        return set(
            Path(runtime.get_scratch_dir(spark).removeprefix("file:")).glob("stash-*")
        )

    df = initial_df = runtime.stash(spark.range(3))
    initial_tables = list_scratch_tables()
    with runtime.ScratchTables(spark) as scratch:
        for _ in range(6):
            df = scratch.replace(df.selectExpr("id + 1 AS id"))
            assert len(list_scratch_tables() - initial_tables) == 1
        assert collect_sorted_rows(df) == [(6,), (7,), (8,)]
    assert list_scratch_tables() == initial_tables and initial_df.count() == 3
