"""Output folders come from the session's shared checkpoint folder."""

from fieldflow.session import checkpoint_root, output_root


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = output_root(spark, "/data/one"), output_root(spark, "/data/two")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_output_setting_wins(spark):
    spark.conf.set("fieldflow.output.dir", "/shared/elsewhere")
    try:
        assert output_root(spark, "/data/one").startswith("/shared/elsewhere/")
    finally:
        spark.conf.unset("fieldflow.output.dir")
