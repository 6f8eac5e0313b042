"""Resolution of the shared work folder."""

from pricelake.config import new_work_dir, shared_dir


def test_shared_folder_is_stable_and_matches_the_session(spark):
    base = shared_dir(spark)
    assert base == shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        assert base == configured.rstrip("/")
    else:
        assert spark.sparkContext.getCheckpointDir().startswith(base) or base in spark.sparkContext.getCheckpointDir()


def test_work_folders_are_new_each_time(spark):
    a, b = new_work_dir(spark, "t"), new_work_dir(spark, "t")
    assert a != b and a.startswith(shared_dir(spark))
