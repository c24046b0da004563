import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from framelake.operators.lookup import join_lookup_table
from tests.comparing import assert_rows_equal


def skewed_df(spark):
    """Return skewed rows and their lookup table. Key 0 has a third of the rows; other keys are unique."""
    df = spark.range(6000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    return df, df.groupBy("key").agg(
        count("*").alias("size"), F.max("id").alias("last")
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10, 10_000])
def test_result_matches_regular_join(spark, broadcast_keys):
    df, lookup_df = skewed_df(spark)
    joined_df = join_lookup_table(df, lookup_df, "key", "size", broadcast_keys)
    assert joined_df.columns == ["key", "id", "last"]
    assert_rows_equal(
        joined_df, [(n, n, n) if n % 3 else (0, n, 5997) for n in range(6000)]
    )


def test_hot_key_does_not_skew_partitions_with_aqe_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_lookup_table(*skewed_df(session), "key", "size", broadcast_keys=10)
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000


def test_empty_inputs_return_no_rows(spark):
    df, lookup_df = skewed_df(spark)
    assert (
        join_lookup_table(
            df.limit(0), lookup_df.limit(0), "key", "size", broadcast_keys=0
        ).collect()
        == []
    )
