"""SparkSession helpers for tests."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import build_session

type Query = Callable[[SparkSession, str], DataFrame]
type Results = Callable[[Query], pa.Table]

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The tests run many small plans once each, so the optimising JIT compiler isn't worth its cost.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone far from UTC to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def local_session() -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    spark = build_session("local[*,2]", _SPARK_CONF)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Write an uncompressed Spark event log to a new folder while the context is active."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *("events", context.applicationAttemptId(), jvm.java.net.URI(folder.as_uri())),
        *(conf, context.hadoopConfiguration()),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with configured(spark, {"spark.sql.ui.explainMode": "extended"}):
            yield
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def running_ahead(
    spark: SparkSession, folder: str, queries: Iterable[Query]
) -> Iterator[Results]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle.

    Yields a function that returns a query's result or raises its exception.
    """

    def run_query(query: Query) -> pa.Table:
        return query(spark, folder).toArrow()

    def get_result(query: Query) -> pa.Table:
        return run_query(query) if futures[query].cancel() else futures[query].result()

    pool = ThreadPoolExecutor(5)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
