"""Reading the text tables and keeping intermediate results of the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import new_output_dir, write_table


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table; the scan reads nothing else."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def column(name: str) -> Column:
    """The column of exactly this name, also if there are dots in it."""
    return F.col(f"`{name}`")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, text string) of ``docs``; a null text counts as empty, other columns are left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal ``df`` by ``columns`` to as many tasks as the session shuffles to.

    Spark merges small partitions unless their number is given; rows that are
    small but take long (a file to read, a group to compare) would meet in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def keep(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Later steps then re-read files instead of repeating the work, also after an
    executor is lost.  For ``rows_per_file`` see :func:`write_table`.
    """
    return write_table(df, new_output_dir(df.sparkSession, f"llm/{job}"), rows_per_file=rows_per_file)
