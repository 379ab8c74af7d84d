import pytest

from spendlake import session


class FakeConf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class FakeContext:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class FakeSession:
    def __init__(self, master, conf_value=None, checkpoint=None):
        self.conf = FakeConf(conf_value)
        self.sparkContext = FakeContext(master, checkpoint)


def test_uses_the_configured_shared_folder():
    fake = FakeSession("yarn", conf_value="hdfs://shared/checkpoints/")
    assert session.shared_dir(fake) == "hdfs://shared/checkpoints"
    assert session.run_dir(fake, "daily").startswith("hdfs://shared/checkpoints/spendlake/daily-")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(FakeSession("yarn"))


def test_local_session_gets_a_temporary_folder():
    fake = FakeSession("local[2]")
    folder = session.shared_dir(fake)
    assert folder and fake.sparkContext.getCheckpointDir() == folder


def test_real_session_has_a_checkpoint_folder(spark):
    assert session.shared_dir(spark)
