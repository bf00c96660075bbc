"""Session settings and the checkpoint folder."""

from __future__ import annotations

from shelfwise.session import RECOMMENDED_CONF, checkpoint_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def test_recommended_settings_keep_adaptive_execution_and_no_ui():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert "spark.sql.sources.partitionOverwriteMode" not in RECOMMENDED_CONF
