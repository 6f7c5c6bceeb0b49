from pyspark.sql import functions as F

from tickerpulse.operators.layout import spread


def test_tasks_do_not_grow_with_the_table(spark, tmp_path):
    """A table twice as large is dealt to twice as many tasks, even from one row group."""
    tasks = []
    for rows in (50_000, 100_000):
        path = f"{tmp_path}/{rows}"
        spark.range(rows).select(F.uuid().alias("text")).coalesce(1).write.parquet(path)
        dealt = spread(spark.read.parquet(path), 2, task_bytes=100_000)
        sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < 1.2 * min(sizes)
        tasks.append(len(sizes))
    assert tasks[0] > 2 and 1.8 < tasks[1] / tasks[0] < 2.2


def test_joined_tables_are_spread_by_what_they_hold(spark):
    rows = spark.range(1000)
    assert spread(rows.join(rows.withColumnRenamed("id", "other")), 3).rdd.getNumPartitions() == 3


def test_rows_of_unknown_size_stay_where_they_are(spark):
    rows = spark.range(10).repartition(2).mapInPandas(lambda frames: frames, "id long")
    kept = spark.createDataFrame(rows.rdd, "id long")
    assert spread(kept, 3).rdd.getNumPartitions() == 2
