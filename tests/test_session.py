"""Where jobs store their outputs."""

from costshare.session import default_parallelism, new_run_dir, shared_root


def test_outputs_go_under_the_configured_shared_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = new_run_dir(spark, "report"), new_run_dir(spark, "report")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/report-") and b.startswith(root.rstrip("/") + "/report-")


def test_fan_out_count_follows_the_cluster(spark):
    assert default_parallelism(spark) == spark.sparkContext.defaultParallelism
