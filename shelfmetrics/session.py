"""Spark session setup, shared scratch storage and concurrent job execution."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default timestamp type (INT96) has no statistics, so cutoff filters could not skip row groups in stored tables.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One export compiles several hundred plan fragments; the default 100-entry cache would evict them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on the tuning."""
    builder = SparkSession.builder.appName("shelfmetrics")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder under ``spark.checkpoint.dir``, which every executor reaches.

    Only a local session may do without the setting: it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not posixpath.dirname(current_dir).endswith(
            posixpath.normpath(urlsplit(configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmetrics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata that needs no Python worker and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable, arguments: Iterable
) -> dict[object, Future]:
    """Call ``job`` on each argument in a thread pool, so that the calls' Spark stages share the cluster.

    Blocks until all calls finish. Returns a future per argument, holding the call's result or exception.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {
            arg: pool.submit(inheritable_thread_target(spark)(job), arg)
            for arg in arguments
        }
