"""Where jobs write: under the session's checkpoint folder, fresh per run."""

from retail_spark.session import new_output_dir, work_root


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/job-") and b.startswith(f"{root}/job-")
