"""Tests for date-partitioned tables and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_multiset, day, create_df
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    get_checkpoint_folder,
)
from tillwatch.storage.tables import StagedWrite, Table

SCHEMA = "name string, day date"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, "day")
    table.replace(create_df(spark, SCHEMA, [("a", day(1)), ("b", day(2)), ("c", None)]))
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path), SCHEMA, "day").read()
    assert (df.dtypes, df.count()) == ([("name", "string"), ("day", "date")], 0)


def test_replace_clears_listed_partitions_and_preserves_untouched_ones(spark, table):
    table.replace(create_df(spark, SCHEMA, [("new", day(1))]), days=[day(2)])
    assert to_multiset(table.read()) == to_multiset([("new", day(1)), ("c", None)])
    assert table.days() == [day(1), day(2), None]


def test_overwriting_partition_from_itself_preserves_snapshot_isolation(table):
    snapshot_df = table.read([day(1)])
    table.replace(snapshot_df.withColumn("name", F.upper("name")))
    table.append(snapshot_df, notes={"step": 2})
    assert (
        to_multiset(snapshot_df)
        == to_multiset(table.read_draft(table.last_write()))
        == to_multiset([("a", day(1))])
    )
    assert to_multiset(table.read([day(1)])) == to_multiset(
        [("A", day(1)), ("a", day(1))]
    )
    assert table.note("step") == 2


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, table):
    rows_before = to_multiset(table.read())
    table.draft(create_df(spark, SCHEMA, [("unseen", day(1))]))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            table.read().withColumn("name", F.raise_error("lost").cast("string"))
        )
    assert to_multiset(table.read()) == rows_before


def test_write_folder_is_unused_once_all_its_partitions_are_replaced(spark, table):
    original_folder = f"{table.path}/{table.last_write().folder}"
    table.replace(create_df(spark, SCHEMA, [("new", day(1)), ("new", day(2))]))
    assert table.unused_folders() == []
    table.replace(create_df(spark, SCHEMA, [("new", None)]))
    assert table.unused_folders() == [original_folder]


def test_latest_version_is_found_without_directory_listing(spark, table, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for step in range(20):
        table.commit(StagedWrite("write=none", []), notes={"step": step})
        assert Table(spark, table.path, SCHEMA, "day").note("step") == step


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


@pytest.mark.parametrize("rows", [0, 5])
def test_intermediate_results_are_written_to_checkpoint_folder(spark, rows):
    materialized_df, count = materialize_counted(spark.range(rows).distinct())
    assert count == materialized_df.count() == rows
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_workspace_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with Workspace(spark) as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = materialize(intermediate_df)
        assert exists_on_disk(intermediate_df)
    assert exists_on_disk(result_df) and not exists_on_disk(intermediate_df)
