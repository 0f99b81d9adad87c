import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from millrace.session import (
    MIB,
    SHUFFLE_PARTITIONS,
    partitions_for,
    scoped_settings,
    splitting_skewed_joins,
)
from tests.support.rows import collect_multiset

# Lower the size thresholds so adaptive query execution treats the test data as a large table.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_scoped_settings_restores_conf_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), scoped_settings(
        spark, {SHUFFLE_PARTITIONS: "7", **SCALED_DOWN_CONF}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_data_size_up_to_parallelism_cap(spark):
    expected = {0: 2, 6: 3, 100: 4, 640: 10, 10**6: 16}
    assert {
        size_mib: partitions_for(spark, size_mib * MIB) for size_mib in expected
    } == expected


def test_skewed_join_key_is_split_across_tasks(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("k"), xxhash64("id").alias("v")
    )
    with scoped_settings(spark, SCALED_DOWN_CONF), splitting_skewed_joins(spark):
        joined_df = skewed_df.join(spark.range(90_000).toDF("k"), "k")
        rows_per_partition = collect_multiset(
            partition_id
            for partition_id, _ in collect_multiset(
                joined_df.select(spark_partition_id(), "v")
            )
        )
    assert rows_per_partition.total() == 90_000
    assert max(rows_per_partition.values()) < 30_000
