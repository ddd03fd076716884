"""Session settings the reconciliation jobs are designed for.

The jobs lean on adaptive query execution: shuffle partitions are coalesced to the advisory
size after each stage, a join side found small at run time becomes a broadcast, and a
skewed partition of an inner or left join is split. Partition sizes are chosen so a task
holds a few hundred megabytes, which fits executor memory on wide tables without spilling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``; adaptive execution
    coalesces them afterwards, so erring high costs little."""
    return max(200, -(-input_bytes // target_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and, given the input size, a shuffle partition count)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if input_bytes is not None:
        builder = builder.config(
            "spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes))
        )
    return builder
