from types import SimpleNamespace

import pytest

from wattloom.session import temporary_settings
from wattloom.workspace import (
    checkpoint,
    resolve_job_folder,
    materialize,
    get_scratch_root,
)


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Build a minimal SparkSession stub for resolving the scratch directory."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        applicationId="app-1",
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///scratch/")
    assert get_scratch_root(cluster_session) == "hdfs:///scratch"
    assert resolve_job_folder(cluster_session, None, "report").startswith(
        "hdfs:///scratch/"
    )
    assert resolve_job_folder(cluster_session, None, "report") != resolve_job_folder(
        cluster_session, None, "report"
    )
    assert (
        resolve_job_folder(cluster_session, "hdfs:///lake/", "report")
        == "hdfs:///lake/report"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session(master, None))


def test_local_mode_falls_back_to_a_single_temp_dir():
    local_session = make_stub_session("local[4]", None)
    assert (
        get_scratch_root(local_session)
        == get_scratch_root(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )


def test_intermediate_results_are_written_to_shared_storage(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == checkpoint(materialized_df).count() == 5
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_settings_restores_conf_after_exception(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(KeyError), temporary_settings(
        spark, dict.fromkeys(conf_keys, "3")
    ):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
        raise KeyError
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
