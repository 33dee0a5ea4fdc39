"""Versioned tables with a ledger of applied batches.

A store is a folder holding immutable table versions and a commit log::

    <store>/<table>/v=<n>-<attempt>/   one Parquet folder per table, version and attempt
    <store>/_log/<n>/                  one row per commit: version, batch_id, kind, attempt

A commit first writes every table of the new version under a fresh attempt
id, then appends its log row; readers only see logged attempts.  A failed
job therefore leaves at most an unlogged folder that no reader sees and that
a retry never collides with, nothing is ever overwritten, and a batch id
found in the log is not applied again.

A commit is either a ``base`` (the full table) or, for tables whose rows
combine by an associative rule such as a sum, a ``delta`` layered on the
latest base.  Applying a batch then writes only rows the batch changed, and
readers combine the base with the deltas after it; ``compact`` folds them
into a new base when the layers pile up.

Rows of a clustered table are dealt to buckets by their first column, to the
same ones in every layer.  Spark then groups them by that column, or by more,
where they lie: combining the layers of a large table shuffles nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import write_table

LOG_SCHEMA = "version bigint, batch_id string, kind string, attempt string, buckets int"


@dataclass(frozen=True)
class Clustered:
    """Layout of a table: its columns as DDL, and those to sort by, the first of which deals the rows to buckets."""

    columns: str
    by: tuple[str, ...]


class ConcurrentCommit(RuntimeError):
    """Another writer has committed the version that this one was about to."""


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str, clustered: dict[str, Clustered] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.clustered = clustered or {}

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no commit yet
                return None
            raise

    def _entries(self) -> list[tuple[int, str, str, str]]:
        """Logged commits in version order (one small row per commit)."""
        log = self._log()
        if log is None:
            return []
        rows = sorted(((int(r["version"]), r["attempt"], r["batch_id"], r["kind"]) for r in log.collect()), reverse=True)
        # Of two writers that logged one version at the same moment, the first attempt by name counts.
        return sorted((v, batch, kind, attempt) for v, attempt, batch, kind in {r[0]: r for r in rows}.values())

    def buckets(self) -> int:
        """Number of buckets of the clustered tables, set by the first commit."""
        return self._log().where(F.col("attempt") == self._entries()[0][3]).first()["buckets"]

    def _read(self, table: str, versions: list[str]) -> DataFrame:
        layout = self.clustered.get(table)
        if layout is None:
            return self.spark.read.parquet(*[f"{self.path}/{table}/{v}" for v in versions])
        return self._read_clustered(f"{self.path}/{table}/{{{','.join(versions)}}}", layout, self.buckets())

    def _read_clustered(self, location: str, layout: Clustered, buckets: int) -> DataFrame:
        # Only a table of the catalog tells Spark of buckets; dropping it leaves its files and the plan that reads them.
        # One scan of all layers, not a union of scans: Spark 4.1.2 takes a union of bucketed scans for bucketed, which it is not.
        name, quoted = f"store_{uuid.uuid4().hex}", location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({layout.columns}) USING parquet CLUSTERED BY ({layout.by[0]}) "
                       f"SORTED BY ({', '.join(layout.by)}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
        rows = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return rows

    def _write(self, df: DataFrame, table: str, version: str, buckets: int | None) -> DataFrame:
        path, layout = f"{self.path}/{table}/{version}", self.clustered.get(table)
        if layout is None:
            return write_table(df, path)
        name = f"store_{uuid.uuid4().hex}"
        df.write.format("parquet").bucketBy(buckets, layout.by[0]).sortBy(*layout.by) \
            .option("path", path).option("compression", "zstd").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        return self._read_clustered(path, layout, buckets)

    def current_version(self) -> int | None:
        entries = self._entries()
        return entries[-1][0] if entries else None

    def has_batch(self, batch_id: str) -> bool:
        return any(e[1] == batch_id for e in self._entries())

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """One logged version of ``table`` (default: the latest), without the layers below it."""
        entries = [e for e in self._entries() if version is None or e[0] == version]
        if not entries:
            raise ValueError(f"store {self.path} has no such version")
        return self._read(table, [f"v={entries[-1][0]}-{entries[-1][3]}"])

    def delta_count(self) -> int:
        """Number of delta commits on top of the latest base."""
        entries = self._entries()
        bases = [e[0] for e in entries if e[2] == "base"]
        return sum(1 for e in entries if e[2] == "delta" and bases and e[0] > bases[-1])

    def read_layers(self, table: str) -> DataFrame:
        """Rows of the latest base of ``table`` and of every delta committed after it."""
        entries = self._entries()
        bases = [e[0] for e in entries if e[2] == "base"]
        if not bases:
            raise ValueError(f"store {self.path} has no base version")
        return self._read(table, [f"v={e[0]}-{e[3]}" for e in entries if e[0] >= bases[-1]])

    def commit(self, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
               batch_id: str, kind: str = "base", buckets: int | None = None) -> int:
        """Write ``tables`` as the next version and log it under ``batch_id``.

        A value may be a callable taking the tables already written in this
        commit (read back from storage), so later tables build on earlier ones
        without recomputing them.  The first commit of a store with clustered
        tables sets their number of ``buckets``; rows that come with as many
        partitions by the same column give one file per bucket.
        """
        current = self.current_version()
        version = 0 if current is None else current + 1
        if self.clustered and current is not None:
            buckets = self.buckets()
        attempt = uuid.uuid4().hex
        written: dict[str, DataFrame] = {}
        for name, df in tables.items():
            written[name] = self._write(df(written) if callable(df) else df, name, f"v={version}-{attempt}", buckets)
        entry = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(batch_id).alias("batch_id"),
            F.lit(kind).alias("kind"), F.lit(attempt).alias("attempt"),
            F.lit(buckets).cast("int").alias("buckets"),
        )
        taken = f"another writer has committed version {version} of {self.path}; apply batch {batch_id} again"
        try:
            entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_log/{version:09d}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_ALREADY_EXISTS":
                raise ConcurrentCommit(taken) from error
            raise
        if not any(e[0] == version and e[3] == attempt for e in self._entries()):
            raise ConcurrentCommit(taken)
        return version

    def compact(self, combine: dict[str, Callable[[DataFrame], DataFrame]], batch_id: str) -> int:
        """Fold the latest base and its deltas into a new base, one combine rule per table."""
        return self.commit({name: fn(self.read_layers(name)) for name, fn in combine.items()}, batch_id, "base")
