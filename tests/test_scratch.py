from types import SimpleNamespace

import pytest

from blotter.scratch import Workspace, materialize, get_shared_folder
from blotter.sources.files import HadoopFileSystem


def mock_session_without_scratch_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_scratch_dir("yarn"))


def test_local_session_reuses_its_shared_folder():
    session = mock_session_without_scratch_dir("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)


def test_workspace_removes_only_its_own_tables(spark):
    with Workspace(spark, "steps") as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = materialize(intermediate_df, "result")
        intermediate_files = intermediate_df.inputFiles()
        with pytest.raises(KeyError):
            workspace.release(result_df)
    assert result_df.count() == 3 and not any(
        map(HadoopFileSystem(spark).exists, intermediate_files)
    )


def test_workspace_removes_allocated_folders_on_exit(spark):
    with Workspace(spark, "steps") as workspace:
        scratch_dir = workspace.folder()
        HadoopFileSystem(spark).write_note(f"{scratch_dir}/note.json", {})
        assert HadoopFileSystem(spark).size(scratch_dir) >= 2
    assert not HadoopFileSystem(spark).exists(scratch_dir)
