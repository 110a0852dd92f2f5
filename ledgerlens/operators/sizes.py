"""DataFrame size estimates from Spark's plan statistics, without running a job."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_sql_conf(spark: SparkSession) -> Any:
    """Return the session's SQLConf, which parses size strings such as ``10MB``."""
    return spark._jsparkSession.sessionState().conf()


def _get_plan_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for scans but far too high after a join."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame automatically."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every input is small enough that key skew cannot overload a task."""
    leaf_plans = df._jdf.queryExecution().analyzed().collectLeaves()
    threshold = get_broadcast_threshold(df.sparkSession)
    return all(
        _get_plan_bytes(leaf_plans.apply(index)) <= threshold
        for index in range(leaf_plans.size())
    )


def repartition_across_cores(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition expensive-to-process rows by ``key_col`` if their scan would leave cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df)
        > num_cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(num_cores, key_col)
