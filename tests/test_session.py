"""Shared folders of a session."""

from dwellspark.session import ensure_checkpoint_dir


def test_checkpoint_folder_is_set_once(spark):
    def current():
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()

    base, before = ensure_checkpoint_dir(spark), current()
    assert ensure_checkpoint_dir(spark) == base and current() == before
