from types import SimpleNamespace

import pytest

from dimlake.errors import DimlakeError
from dimlake.parallel import parallel_map
from dimlake.sources.files import Folder
from dimlake.workspace import materialize, get_shared_folder, staged


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
    assert get_shared_folder(session) == "hdfs:///work"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(DimlakeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_materialized_dataframe_reads_from_shared_folder(spark):
    df = materialize(spark.range(3), "numbers")
    shared_uri = Folder(spark, get_shared_folder(spark)).uri
    assert df.count() == 3
    assert all(
        Folder(spark, file).uri.startswith(shared_uri) for file in df.inputFiles()
    )


def test_staged_files_are_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), staged(spark.range(3), "numbers") as df:
        files = df.inputFiles()
        assert df.count() == 3
        raise InterruptedError
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_parallel_map_propagates_exceptions(spark):
    assert parallel_map(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 6 // n, [1, 0, 3])
