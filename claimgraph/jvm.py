"""Wrappers for all of the library's uses of PySpark's private JVM (Py4J) APIs.

Isolating them here means a Spark upgrade or a migration to Spark Connect affects only this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def open_gzip_stream(spark: SparkSession, stream):
    """Wrap a Hadoop input stream in a JVM stream that decompresses gzip data."""
    return getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which a file is never split across tasks, regardless of file count."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def with_fixed_splits(scan_df: DataFrame) -> DataFrame | None:
    """Pin the file splits of ``scan_df`` for all later jobs; return None if it has no input files.

    Without this, each job recomputes the splits from the cluster's current core count.
    """
    spark = scan_df.sparkSession
    rdd = scan_df._jdf.queryExecution().toRdd()
    if not rdd.getNumPartitions():
        return None
    jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, scan_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, which is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    scans = (node for node in leaf_nodes if node.nodeName() == "LogicalRelation")
    return sum(int(scan.stats().sizeInBytes()) for scan in scans)


def is_observation_pruned(observation: Observation) -> bool:
    """Return whether the observed stage was pruned from the executed plan."""
    return observation._jo.getRow().size() == 0


def require_query(spark: SparkSession, statement: str) -> None:
    """Raise a parse error unless ``statement`` is a query, as opposed to a command."""
    spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
