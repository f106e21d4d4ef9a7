"""Rows dealt out to tasks that hold their share in memory."""

from gambit.functions.whole import TASK_ROWS, deal_out


def test_more_rows_get_more_partitions(spark):
    rows = spark.range(100).withColumnRenamed("id", "tournament_id")
    assert deal_out(rows, 100, "tournament_id").rdd.getNumPartitions() == 8
    assert deal_out(rows, 30 * TASK_ROWS, "tournament_id").rdd.getNumPartitions() == 30
