"""Streaming sources and sinks shared by the stream jobs.

Sources are Parquet file streams: new files in a folder become new rows, and
the checkpoint records which files were read, so a restarted query resumes
where it stopped.

Every micro-batch appends its rows to a folder of its own.  A batch that is
replayed after a failure appends only the rows that the first attempt did not
leave there, so each counts once.  Nothing depends on the order in which files
arrive, so there is no watermark and no row comes too late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabulon.sources import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder``, with the table's declared schema.

    Without ``glob``, ``folder`` is a folder of tables, and the table either a
    file ``<table>.parquet`` or a folder of that name with part files.  With it,
    the files of ``folder`` that it selects are read.  Files are taken oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", False)
    if glob is None:
        own = f"{folder.rstrip('/')}/{table}.parquet"
        one_file = any(f.endswith(f"/{table}.parquet") for f in spark.read.schema(SCHEMAS[table]).parquet(own).inputFiles())
        folder, glob = (folder, f"{table}.parquet") if one_file else (own, None)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All rows below ``path``; None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def rows_not_in(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose keys are not in ``stored``; nulls equal nulls."""
    same = reduce(lambda a, b: a & b, [F.col(f"new.`{c}`").eqNullSafe(F.col(f"stored.`{c}`")) for c in keys])
    return rows.alias("new").join(stored.alias("stored"), same, "left_anti")


def start_batches(events: DataFrame, sink: str, checkpoint: str, new_rows: Callable[[DataFrame, str], DataFrame],
                  every: str | None = None) -> StreamingQuery:
    """Append ``new_rows(batch, folder)`` of every micro-batch to its own ``folder`` below ``sink``.

    ``new_rows`` leaves out what the folder holds already.  A sink belongs to one
    checkpoint, which numbers its batches.  With ``every`` None the query
    processes the files present and stops; with an interval such as
    ``"1 minute"`` it keeps running and is returned to the caller.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink}/batch={batch_id}"
        new_rows(batch, folder).write.mode("append").parquet(folder)

    writer = events.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)).start()
    if every is None:
        query.awaitTermination()
    return query


def start_sums(events: DataFrame, sink: str, checkpoint: str, sums: Callable[[DataFrame], DataFrame], keys: Sequence[str],
               every: str | None = None) -> StreamingQuery:
    """Keep ``sums(batch)`` per ``keys`` of every micro-batch at ``sink`` (see :func:`start_batches`, :func:`read_sums`)."""

    def new_sums(batch: DataFrame, folder: str) -> DataFrame:
        rows = sums(batch)
        stored = stored_rows(batch.sparkSession, folder, rows.schema)
        return rows if stored is None else rows_not_in(rows, stored, keys)

    return start_batches(events, sink, checkpoint, new_sums, every)


def read_sums(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Sums per key over all batches; null keys form groups."""
    rows = spark.read.option("recursiveFileLookup", True).parquet(sink)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def fold_sums(spark: SparkSession, sink: str, keys: Sequence[str], new_sink: str) -> None:
    """Write the sums of all batches at ``sink`` to ``new_sink`` as one.

    A stopped stream that is started again with its checkpoint and ``new_sink``
    goes on from there, and reads no longer visit one folder per batch.
    """
    read_sums(spark, sink, keys).write.parquet(f"{new_sink}/folded")
