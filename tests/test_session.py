"""Session helpers: partition sizing, lineage cuts and their clean-up."""

from __future__ import annotations

import os

import pytest

from cohortmine import session
from cohortmine.session import LineageScope, checkpoint_root, cut_lineage, sized_conf


def test_sized_conf_scales_partitions_with_input():
    small = sized_conf(10 * 1024 ** 2, total_cores=8)
    large = sized_conf(100 * 1024 ** 4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 204800
    assert large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "204800"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_cut_lineage_writes_under_the_checkpoint_folder(spark):
    root = _local(checkpoint_root(spark))
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    df = cut_lineage(spark.range(10), "probe")
    assert df.count() == 10
    made = set(os.listdir(root)) - before
    assert len(made) == 1 and next(iter(made)).startswith("probe-")


def test_lineage_scope_removes_only_its_own_folders(spark):
    root = _local(checkpoint_root(spark))
    keep = cut_lineage(spark.range(3), "kept")
    with LineageScope(spark) as scope:
        inside = scope.cut(spark.range(5), "scoped")
        assert inside.count() == 5
        made = [p for p in os.listdir(root) if p.startswith("scoped-")]
        assert len(made) == 1
    assert not [p for p in os.listdir(root) if p.startswith("scoped-")]
    assert keep.count() == 3


def test_files_of_tasks_need_a_shared_folder_on_clusters(spark, monkeypatch):
    assert session.shared_output_path(spark, "x") == session.output_path(spark, "x")
    monkeypatch.setattr(session, "output_root", lambda spark: f"file:{os.getcwd()}/spark-warehouse")
    assert session.shared_output_path(spark, "x").endswith("spark-warehouse/x")
    monkeypatch.setattr(session, "_runs_on_one_machine", lambda spark: False)
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: "/shared/checkpoints")
    assert session.shared_output_path(spark, "x") == "file:/shared/checkpoints/x"
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: None)
    with pytest.raises(ValueError, match="share"):
        session.shared_output_path(spark, "x")
    monkeypatch.setattr(session, "output_root", lambda spark: "hdfs://store/out")
    assert session.shared_output_path(spark, "x") == "hdfs://store/out/x"
