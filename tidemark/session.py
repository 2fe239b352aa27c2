"""Session helpers: a local session for tests and the command line, and the
shared working folder that jobs write tables, checkpoints and stream state to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keeps the state of streams on disk instead of in executor memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; jobs write their tables,
    stream checkpoints and lineage cuts below it. When it is unset and the
    session runs in local mode, a fresh folder is made and registered so that
    later calls agree; a cluster session without the setting is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context keep their state on disk, with a memory limit for all of it in an executor.

    By default a session holds state in executor memory, which grows with the rows that a stream must remember."""
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def resume_dir(spark: SparkSession, job: str, table: str, grows: bool = True) -> str:
    """The folder of ``job`` over ``table`` under the shared folder, the same in every
    run, so that a job that was stopped finds what it has done.

    A table in a single file can only change by being rewritten, and then a new folder is
    due. A folder of files grows by new ones, which the job takes up; if it no longer
    ``grows``, any change to its files starts a new folder."""
    files = spark.read.format("binaryFile").load(table).select("path", "length", "modificationTime")
    if grows:
        files = files.where(F.col("path").endswith("/" + table.rstrip("/").rsplit("/", 1)[-1]))
    state = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return f"{shared_dir(spark)}/{job}/{hashlib.md5(f'{table} {state}'.encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint in the shared folder and return the
    checkpointed frame: later jobs read it back instead of replaying its whole
    lineage when an executor is lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
