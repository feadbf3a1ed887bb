"""The shared working folder comes from the session, never from a default."""

import pytest

from tickbars.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, directory, conf_value):
        self.directory = directory
        self.conf = _Conf(conf_value)

    def getCheckpointDir(self):
        return self.directory

    def getConf(self):
        return self.conf


class _Session:
    def __init__(self, directory=None, conf_value=None):
        self.sparkContext = _Context(directory, conf_value)


def test_raises_when_no_folder_is_named():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session())


def test_uses_the_context_folder_then_the_setting():
    assert checkpoint_root(_Session("hdfs://nn/ckpt/abc/")) == "hdfs://nn/ckpt/abc"
    assert checkpoint_root(_Session(None, "hdfs://namenode/checkpoints")) == "hdfs://namenode/checkpoints"


def test_work_folders_are_new_each_time():
    session = _Session("/shared/ckpt")
    first, second = new_work_dir(session, "upsert"), new_work_dir(session, "upsert")
    assert first != second and first.startswith("/shared/ckpt/upsert-")
