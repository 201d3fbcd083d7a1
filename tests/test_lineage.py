"""Tests for cleaning up shuffle files upstream of a checkpoint."""

from pyspark.sql.functions import col

from rankloom.operators.lineage import cut_plan, materialize


def test_shared_shuffles_are_freed_without_traversing_every_lineage_path(
    spark, six, monkeypatch
):
    def get_shuffle_ids():
        statuses = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    # Spark's built-in cleanup would never finish traversing this DataFrame's 2**40 lineage paths.
    monkeypatch.delattr("pyspark.RDD.cleanShuffleDependencies")
    initial_shuffle_ids = get_shuffle_ids()
    df = spark.range(0, 4, 1, 1)
    with six.pinned():
        for _ in range(40):
            shared_df = cut_plan(df.repartition(1))
            df = shared_df.filter(col("id") < 2).union(shared_df.filter(col("id") >= 2))
        materialized_df = materialize(df, free_shuffles=True)
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3]
