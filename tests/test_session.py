"""Tables stored between the steps of a job."""

from __future__ import annotations

from starforge.session import DELETE_SHUFFLES, stored


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DELETE_SHUFFLES)
    table = stored(spark.range(1000).repartition(4, "id").groupBy("id").count(), "counts")
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and spark.conf.get(DELETE_SHUFFLES) == setting
