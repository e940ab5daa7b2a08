"""Session construction and shared storage locations.

Jobs that store tables (dimension versions, vault tables, stream sinks, snapshots) write them
under the shared folder that the cluster names in ``spark.checkpoint.dir``. Every run takes a
fresh sub-folder, so concurrent or repeated runs never overwrite each other's files.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, skew-join splitting."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir`` of the session.

    Where it is unset, the folder given to ``SparkContext.setCheckpointDir`` serves. Where neither is
    set and Spark runs in local mode (a laptop or a test), a fresh temporary folder is taken for the
    life of the Spark context. On a cluster one of the two is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for one stored table or stream checkpoint of this run."""
    return f"{storage_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short key for the current version of an input: its files' paths, sizes and modification times.

    Only file metadata is read (the ``binaryFile`` source skips contents that are not selected).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    parts = sorted(f"{r.path}:{r.length}:{r.modificationTime}" for r in files.collect())
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder lies at ``path``, in any store that Spark reads."""
    try:
        spark.read.schema("value string").text(path)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write job committed a table at ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint under the shared folder; survives executor loss, unlike a local one."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
