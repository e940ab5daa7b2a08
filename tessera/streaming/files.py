"""File-drop conversion: each CSV file arriving in a watched folder is checked against a declared
contract and converted to Parquet and Avro under its own base name.

New files are discovered by a streaming ``binaryFile`` source that reads only paths and sizes
(not contents). Each micro-batch lists its new files; each file is validated from its header and
then converted by an ordinary distributed read and write, so a file is never pulled through the
driver. Status rows are written per batch id, so a replayed batch rewrites its own status.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.files import check_contract, read_csv, write_avro

STATUS_SCHEMA = "file_name string, status string, rows bigint, reason string"


def _base_name(path: str) -> str:
    name = os.path.basename(path.rstrip("/"))
    return name[:-4] if name.lower().endswith(".csv") else name


def convert_file(spark: SparkSession, path: str, out_dir: str, contract: Sequence[str]) -> tuple[str, str, int, str]:
    """Validates one CSV file's header against the contract, then writes ``<base>.parquet`` and
    ``<base>.avro``. Nothing is written for a rejected file."""
    header = spark.read.option("header", True).csv(path).columns
    reason = check_contract(header, contract)
    name = os.path.basename(path)
    if reason is not None:
        return name, "rejected", 0, reason
    schema = ", ".join(f"`{c}` string" for c in contract)
    rows = read_csv(spark, path, schema, multiline=True).cache()
    base = _base_name(path)
    rows.write.mode("overwrite").parquet(f"{out_dir}/{base}.parquet")
    write_avro(rows, f"{out_dir}/{base}.avro", mode="overwrite")
    n = rows.count()
    rows.unpersist()
    return name, "converted", n, ""


def stream_convert_csv(spark: SparkSession, in_dir: str, out_dir: str, contract: Sequence[str], checkpoint: str,
                       status_dir: str, files_per_batch: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Converts every CSV file that arrives in ``in_dir``, once, as it arrives."""
    arrivals = (spark.readStream.format("binaryFile")
                .schema("path string, modificationTime timestamp, length bigint, content binary")
                .option("pathGlobFilter", "*.csv")
                .option("maxFilesPerTrigger", files_per_batch).load(in_dir).select("path"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        results = [convert_file(spark, p, out_dir, contract) for p in paths]
        spark.createDataFrame(results, STATUS_SCHEMA).write.mode("overwrite").parquet(f"{status_dir}/batch={batch_id}")

    return (arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"availableNow": True})).start())


def read_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """Conversion status rows of every processed file."""
    try:
        return spark.read.parquet(status_dir).select("file_name", "status", F.col("rows").cast("bigint"), "reason")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], STATUS_SCHEMA)
        raise
