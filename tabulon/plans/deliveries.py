"""Tables delivered as lines of text: tumor measurements in CSV, labelled points in LIBSVM format.

Deliveries may be concatenated, so headers, comments and blank lines can stand
anywhere.  A broken line never fails the load: it goes to a quarantine table
with its text and a reason.  A line end left at the end of a line (LF or CRLF)
is no part of it, so files from any system give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.quality import split_by_problem
from tabulon.session import job_output_dir, write_table
from tabulon.sources import read_table
from tabulon.sources.tables import TUMOR_COLUMNS

SCAN_HEADER = ",".join(c.replace("_", " ") for c in TUMOR_COLUMNS)
_SCAN_FIELDS = len(TUMOR_COLUMNS) + 1
_SCAN_LINE = r"^\d+(,(-?\d+(\.\d+)?)?){%d}\z" % len(TUMOR_COLUMNS)

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)"
_POINT_LINE = rf"^{_NUMBER}( +\d+:{_NUMBER})*\z"


def _without_line_end(line: str) -> Column:
    return F.regexp_replace(line, r"\r?\n?\z", "")


def parse_scan_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(measurements with their row number, quarantined lines) of CSV text in the ``line`` column.

    The header names the 30 measurements but not the row number in front of
    them, so fields are read by position under a declared schema.
    """
    text = _without_line_end("line")
    problem = (
        F.when(F.size(F.split(text, ",", -1)) != _SCAN_FIELDS, F.lit(f"not {_SCAN_FIELDS} fields"))
        .when(~text.rlike(_SCAN_LINE), F.lit("a field is not a number"))
        .when(F.substring_index(text, ",", 1).try_cast("bigint").isNull(), F.lit("the row number is too large"))
    )
    valid, quarantined = split_by_problem(lines.where((F.trim(text) != "") & (text != SCAN_HEADER)), problem)
    schema = ", ".join(["row_no BIGINT", *[f"{c} DOUBLE" for c in TUMOR_COLUMNS]])
    return valid.select(F.from_csv(text, schema).alias("scan")).select("scan.*"), quarantined


def load_scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the measurement table and the quarantined lines of a CSV delivery; return the measurements."""
    scans, quarantined = parse_scan_lines(read_table(spark, tables_dir, "scan_csv_lines"))
    out = job_output_dir(spark, "load_scan_csv")
    write_table(quarantined, f"{out}/quarantine")
    return write_table(scans, f"{out}/scans")


LOAD_SCAN_CSV_SQL = f"""
WITH d AS (
  SELECT string_split(line, ',') AS f FROM scan_csv_lines
  WHERE regexp_full_match(line, '\\d+(,(-?\\d+(\\.\\d+)?)?){{{len(TUMOR_COLUMNS)}}}'))
SELECT CAST(f[1] AS BIGINT) AS row_no,
  {", ".join(f"CAST(nullif(f[{i}], '') AS DOUBLE) AS {c}" for i, c in enumerate(TUMOR_COLUMNS, 2))}
FROM d
"""


def _position(item: Column) -> Column:
    return F.substring_index(item, ":", 1).try_cast("int")


def parse_point_lines(lines: DataFrame, num_features: int) -> tuple[DataFrame, DataFrame]:
    """(labelled sparse points, quarantined lines) of LIBSVM text in the ``line`` column.

    Positions count from 1 in the text and from 0 in ``indices``; zero values
    are left out.
    """
    text = F.trim(_without_line_end("line"))
    items = F.split(text, " +")
    pairs = F.slice(items, 2, F.size(items))
    positions = F.transform(pairs, _position)
    in_range = F.forall(positions, lambda p: p.between(1, num_features))
    problem = (
        F.when(~text.rlike(_POINT_LINE), F.lit("not a label followed by position:value items"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit(f"a position is not from 1 to {num_features}"))
        .when(positions != F.array_sort(F.array_distinct(positions)), F.lit("positions do not ascend"))
    )
    valid, quarantined = split_by_problem(lines.where((text != "") & ~text.startswith("#")), problem)
    parsed = F.transform(pairs, lambda p: F.struct(
        (_position(p) - 1).alias("at"), F.substring_index(p, ":", -1).cast("double").alias("value")))
    points = valid.select(F.element_at(items, 1).cast("double").alias("label"),
                          F.filter(parsed, lambda p: p["value"] != 0).alias("held"))
    return points.select("label", F.lit(num_features).alias("num_features"), F.col("held.at").alias("indices"),
                         F.col("held.value").alias("values")), quarantined


def load_libsvm_points(spark: SparkSession, tables_dir: str, num_features: int = 10) -> DataFrame:
    """Write the point table and the quarantined lines of a LIBSVM delivery; return the points."""
    points, quarantined = parse_point_lines(read_table(spark, tables_dir, "point_libsvm_lines"), num_features)
    out = job_output_dir(spark, "load_libsvm_points")
    write_table(quarantined, f"{out}/quarantine")
    return write_table(points, f"{out}/points")


LOAD_LIBSVM_POINTS_SQL = r"""
WITH d AS (
  SELECT string_split_regex(trim(line), ' +') AS items FROM point_libsvm_lines
  WHERE regexp_full_match(trim(line), '[+-]?(\d+\.?\d*|\.\d+)( +\d+:[+-]?(\d+\.?\d*|\.\d+))*')),
p AS (
  SELECT CAST(items[1] AS DOUBLE) AS label,
    list_transform(items[2:], lambda x: CAST(split_part(x, ':', 1) AS BIGINT)) AS places,
    list_transform(items[2:], lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS v
  FROM d)
SELECT label, 10 AS num_features,
  list_transform(list_filter(places, lambda x, i: v[i] <> 0), lambda x: x - 1) AS indices,
  list_filter(v, lambda x: x <> 0) AS values
FROM p
WHERE places = list_sort(list_distinct(places)) AND len(list_filter(places, lambda x: x < 1 OR x > 10)) = 0
"""
