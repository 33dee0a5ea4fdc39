"""Where jobs keep what they write.

Every job that publishes a table, a quarantine or a stream checkpoint writes it
below one shared folder: the session's ``spark.checkpoint.dir``.  On a cluster
that setting names shared storage visible to every executor, so a written table
survives the loss of any executor and cuts lineage for the steps that follow.
Only when the setting is absent (a local session) does the library choose a
folder, and then it uses the session's warehouse folder, never a machine-local
temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_SETTING = "spark.tabulon.run"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables; sets the checkpoint dir when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tabulon"
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{checkpoint_root(spark)}/tabulon/{job}/{uuid.uuid4().hex}"


def job_output_dir(spark: SparkSession, job: str) -> str:
    """The folder for what ``job`` writes beside its result: residuals, quarantines, assignments, predictions.

    A caller who wants to find these names the run in the session setting
    ``spark.tabulon.run``; the folder is then ``<shared folder>/tabulon/<job>/<run>``.
    A second run of a job under one name fails instead of mixing its files with
    the first.  Without a name every run gets a fresh folder.
    """
    run = spark.conf.get(RUN_SETTING, None)
    return f"{checkpoint_root(spark)}/tabulon/{job}/{run}" if run else new_output_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading the written files back gives later steps a short lineage: a lost
    executor re-reads files instead of recomputing the whole plan.  Writers and
    readers hold many rows of a file at once; ``rows_per_file`` bounds that where
    single rows are very large.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
