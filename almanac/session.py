"""Session-level helpers: where shared output goes and how tables are written.

Every job that must leave a table behind writes it under one shared folder.
On a cluster that folder is the one the session names in
``spark.checkpoint.dir`` (a distributed file system path visible to all
executors); the same folder also serves ``DataFrame.checkpoint()``. Each write
goes to a fresh sub-folder, so nothing written earlier is ever overwritten or
removed.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
TABLE_PREFIX = "almanac_"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session sets it (and registers it
    as the checkpoint directory of the context). Only when it is unset does it
    fall back to a folder inside the session's warehouse directory, and only
    where all work runs on this machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"on a cluster, {CHECKPOINT_KEY} must name a shared folder")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_almanac_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one write of the named output."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/almanac/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def folder_table(name: str, data_dir: str) -> str:
    """Name for a table that lasts between runs over one data folder."""
    return f"{name}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """What ``save_table`` last wrote under this name, if anything."""
    table = TABLE_PREFIX + name
    return spark.table(table) if spark.catalog.tableExists(table) else None


def _drop_own_table(spark: SparkSession, table: str) -> None:
    """Unregister a previous external table of ours with this name.

    Only the catalog entry goes: the table is external, so its files stay.
    Tables that are managed, or that live outside the shared folder, are never
    touched; a clash with one of those raises instead.
    """
    if not spark.catalog.tableExists(table):
        return
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    details = {r["col_name"]: r["data_type"] for r in info}
    location = details.get("Location", "") or ""
    kind = (details.get("Type", "") or "").upper()
    root = shared_root(spark)
    if kind != "EXTERNAL" or root.split(":", 1)[-1].lstrip("/") not in location:
        raise ValueError(f"table {table} exists and was not written by almanac")
    spark.sql(f"DROP TABLE {table}")


def save_table(
    df: DataFrame,
    name: str,
    *,
    partition_by: list[str] | None = None,
    key: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write ``df`` as a named external table in a fresh shared folder.

    ``partition_by`` gives a directory-partitioned table (for example by
    year). Rows are brought together by those columns first, so each folder
    gets a few files of normal size; large folders are still written by many
    tasks. ``key`` gives a table bucketed and sorted by those columns, so that
    later joins and aggregations on the key read it without a shuffle. Returns
    the table as read back from storage, which also cuts the lineage.
    """
    spark = df.sparkSession
    table = TABLE_PREFIX + name
    path = fresh_path(spark, name)
    if key:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, *key).write.bucketBy(n, *key).sortBy(*key)
    elif partition_by:
        writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by)
    else:
        writer = df.write
    # The old table stays readable until the new one is complete.
    fresh = f"{table}_{uuid.uuid4().hex[:12]}"
    writer.format("parquet").option("path", path).mode("errorifexists").saveAsTable(fresh)
    _drop_own_table(spark, table)
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return spark.table(table).select(*df.columns)


def save_with_rejects(
    df: DataFrame, name: str, rejected: list[str], *, good: str = "ok", partition_by: list[str] | None = None
) -> DataFrame:
    """Write accepted and refused rows in one pass and return the accepted.

    ``df`` has a column ``status``: ``good``, or why a row was refused. The
    table is partitioned by it, so reading one part never touches the other.
    The view ``<name>_quarantine`` shows the columns ``rejected`` of the
    refused rows and their ``reason``.
    """
    saved = save_table(df, name, partition_by=["status", *(partition_by or [])])
    shown = ", ".join([*rejected, "status AS reason"])
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {TABLE_PREFIX}{name}_quarantine AS SELECT {shown} FROM {TABLE_PREFIX}{name} WHERE status <> '{good}'"
    )
    return saved.where(F.col("status") == good).drop("status")
