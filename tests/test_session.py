"""The shared folder that jobs write below."""

from clickcredit.session import LISTING_TASKS, few_listing_tasks, run_folder, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_run_folders_are_new_for_each_run(spark):
    first, second = run_folder(spark, "report"), run_folder(spark, "report")
    assert first != second
    assert first.startswith(shared_dir(spark)) and second.startswith(shared_dir(spark))


def test_listing_settings_hold_only_inside(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(name)) == LISTING_TASKS < int(before)
    assert spark.conf.get(name) == before
