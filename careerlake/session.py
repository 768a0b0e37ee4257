"""SparkSession builders with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, and the default cache of 100 classes is too small for even one job.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Loading the ICU case mappings takes seconds per JVM, and the built-in ones are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `spark-submit`.

    In local mode, shuffle partitions default to one per core unless configured explicitly.
    """
    conf = {**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    spark = SparkSession.builder.appName("careerlake").config(map=conf).getOrCreate()
    sc = spark.sparkContext
    if is_single_machine(sc.master) and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def is_single_machine(master: str) -> bool:
    return master.partition("[")[0] == "local"


def local_session(
    cores: int = 8, memory: str = "8g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session({**local_conf, **(extra_conf or {})})
