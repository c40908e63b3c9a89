"""Tests for scratch tables, published versions and keyed tables."""

import random
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from halfstar.session import run_concurrently
from halfstar.storage import keyed, parquet, scratch
from halfstar.storage.publish import OutputFolder
from tests.helpers import rows, stop_before_commit


def test_scratch_tables_persist_in_checkpoint_dir_until_released(spark):
    df, metrics = scratch.materialize_with_metrics(spark.range(5), total=F.sum("id"))
    path = Path(df.inputFiles()[0].removeprefix("file:"))
    assert metrics == {"total": 10}
    assert path.is_relative_to(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    scratch.release(df)
    assert not path.exists()


def test_cluster_session_requires_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_local_session_defaults_to_checkpoint_dir_in_warehouse(spark, tmp_path):
    session = mock.Mock(
        wraps=spark, _jvm=spark._jvm, conf={"spark.sql.warehouse.dir": str(tmp_path)}
    )
    session.sparkContext.master = "local[2]"
    session.sparkContext.getCheckpointDir.side_effect = [
        None,
        mock.DEFAULT,
        mock.DEFAULT,
    ]
    assert (
        Path(scratch.get_checkpoint_dir(session).removeprefix("file:")).parent
        == tmp_path / "checkpoints"
    )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(parquet, "OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(parquet.Observation, "get", property(lambda _: time.sleep(1)))
    assert scratch.materialize_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }


def test_scratch_scope_releases_only_its_own_tables_across_threads(spark):
    outer_df = scratch.materialize(spark.range(5))
    with scratch.scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        path = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()
    assert outer_df.count() == 5


def test_release_ignores_non_scratch_tables(spark, folder):
    published_df = folder.publish({"numbers": spark.range(3)}).table("numbers")
    scratch.release(published_df)
    assert published_df.count() == 3


def test_publish_replaces_current_version_atomically(spark, folder):
    assert folder.latest() is None
    folder.publish({"a": spark.range(1), "b": spark.range(2)}, {"mu": 1 / 3})
    with stop_before_commit("output"):
        folder.publish({"a": spark.range(7)})
    assert (folder.current().row_counts, folder.current().notes) == (
        {"a": 1, "b": 2},
        {"mu": 1 / 3},
    )
    folder.publish({"a": spark.range(0)})
    assert folder.current().row_counts == {"a": 0}
    assert folder.current().table("a").columns == ["id"]


def test_failed_validation_aborts_publish(spark, folder):
    def fail_validation(version):
        raise ValueError(f"{version.table('a').count()} rows")

    with pytest.raises(ValueError, match="3 rows"):
        folder.publish({"a": spark.range(3)}, before_commit=fail_validation)
    with pytest.raises(FileNotFoundError):
        folder.current()


def test_keyed_table_upserts_match_dict_updates_across_compactions(
    table, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    schema = "key int, value int"
    rng = random.Random(1)
    keyed_table = keyed.KeyedTable(folder, ["key"], schema)
    expected = {}
    for batch_id, batch_size in enumerate([40, 2, 0, 3, 2, 30, 25, 1]):
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample([None, *range(45)], batch_size)
        }
        assert not keyed_table.has_batch(batch_id)
        keyed_table.upsert(table(schema, changes.items()), batch_id)
        expected |= changes
        assert keyed_table.has_batch(batch_id)
        result_df = keyed_table.read()
        assert rows(result_df) == rows(table(schema, expected.items()))
        assert len({Path(file).parent for file in result_df.inputFiles()}) <= 3


def test_summed_table_upsert_rewrites_only_affected_keys(table, folder):
    schema = "key string, n bigint"
    summed_table = keyed.SummedTable(folder, ["key"], schema)
    summed_table.upsert(table(schema, [("a", 1), (None, 2)]))
    summed_table.upsert(table(schema, [("b", 5), (None, -1)]))
    assert rows(summed_table.read()) == [(None, 1), ("a", 1), ("b", 5)]
    assert folder.current().row_counts == {"rows": 2}


def test_keyed_table_read_prunes_partitions(table, folder):
    schema = "day int, key int"
    keyed_table = keyed.KeyedTable(folder, ["key"], schema, partitioned_by="day")
    keyed_table.upsert(table(schema, [(9, 1), (3, 2), (None, 3)]))
    recent_df = keyed_table.read(partitions=[9, 10])
    assert [Path(file).parent.name for file in recent_df.inputFiles()] == ["day=9"]
    assert rows(recent_df) == [(9, 1)]
    assert rows(keyed_table.read(partitions=[])) == []
    assert rows(keyed_table.read()) == [(None, 3), (3, 2), (9, 1)]


@pytest.mark.parametrize(
    ("grace_seconds", "remaining"), [(0, [1, 3, 4]), (3_600, [1, 2, 3, 4])]
)
def test_table_expires_only_compacted_layers_from_current_run(
    table, folder, monkeypatch, grace_seconds, remaining
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    schema = "key string, n bigint"
    previous_run, current_run = (
        keyed.SummedTable(folder, ["key"], schema, None, grace_seconds)
        for _ in range(2)
    )
    for summed_table in (previous_run, current_run, current_run, current_run):
        summed_table.upsert(table(schema, [("a", 1)]))
    assert rows(current_run.read()) == [("a", 4)]
    assert (
        sorted(int(path.parent.name[1:]) for path in Path(folder.path).glob("*/rows"))
        == remaining
    )


def test_auto_generated_folder_path_is_logged(spark, caplog):
    assert OutputFolder.given_or_new(spark, None, "report").path in caplog.text
