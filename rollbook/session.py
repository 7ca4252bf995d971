"""Spark session defaults and session-dependent helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of Spark actions that one job runs concurrently.
MAX_CONCURRENT_ACTIONS = 8

# These settings affect only performance and memory usage, not results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Staged files compress about 15x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # The driver lists a few years of weekly partitions faster than a listing job can start.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Jobs run many query plans. These three settings reduce the startup overhead of each.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with Rollbook's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: int) -> None:
    """Set a Spark config value unless it is already set. The setting must not affect results."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, as Spark's default of 64 MB is copied several times off-heap."""
    set_conf_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 6 << 20)


def trim_native_heap(spark: SparkSession) -> bool:
    """Ask the session's JVM to release freed memory to the OS. Return whether this is supported.

    Compiling generated code for many plans briefly uses hundreds of megabytes off-heap. The C
    allocator retains that memory, and garbage collection cannot reclaim it. This runs the ``jcmd``
    command ``System.trim_native_heap``, which is not available on every JVM.
    """
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # The class that implements this interface is JVM-internal, so Py4J cannot call it directly.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError:
        return False
    return True


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a local relation from config values, so the optimizer knows that it is small."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so a small one does not leave the cluster idle.

    Each is submitted as soon as ``items`` yields it, while later ones are still being planned.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
