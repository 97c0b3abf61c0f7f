"""Where jobs write: the configured shared folder, or a stable local folder in local mode."""

import pytest

from cinelake.session import shared_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"file:{path}/run-1"


class _Session:
    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    assert shared_root(_Session("hdfs://nn/shared/", "yarn")) == "hdfs://nn/shared"


def test_local_fallback_is_stable():
    s = _Session(None, "local[4]")
    first = shared_root(s)
    assert first == shared_root(s) and first.startswith("file:")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(_Session(None, "yarn"))
