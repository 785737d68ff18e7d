from tallyho.session import DEFAULT_CONF, shared_dir, work_path


def test_work_paths_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_sessions_run_in_utc_with_adaptive_execution(spark):
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"
