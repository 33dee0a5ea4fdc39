import pytest

from tabulon.plans import deliveries
from tests.sql_check import assert_matches_sql
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")

CASES = [
    (deliveries.load_scan_csv, deliveries.LOAD_SCAN_CSV_SQL),
    (deliveries.load_libsvm_points, deliveries.LOAD_LIBSVM_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_broken_scan_lines_are_quarantined(spark):
    # made-up lines, one of each kind
    full = ",".join(["7", "1.5", *[""] * 28, "-2"])
    lines = [full, full, deliveries.SCAN_HEADER, "", "  ", full + ",", "8,1.5", full.replace("1.5", "1.5e3"), "x" + full]
    scans, broken = deliveries.parse_scan_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = scans.collect()
    assert [(r.row_no, r.mean_radius, r.mean_texture, r.worst_fractal_dimension) for r in rows] == [(7, 1.5, None, -2.0)] * 2
    assert sorted(r.reason for r in broken.collect()) == ["a field is not a number"] * 2 + ["not 31 fields"] * 2


def test_broken_point_lines_are_quarantined(spark):
    # made-up lines, one of each kind
    lines = [" 1  1:2 3:0.0 4:-1.5 ", "-2.5", "# note", "", "1 2:1 2:1", "1 3:1 2:1", "1 0:1", "1 5:1", "1 99999999999:1", "1 2:", "a 1:1"]
    points, broken = deliveries.parse_point_lines(spark.createDataFrame([(x,) for x in lines], "line string"), 4)
    assert sorted(tuple(r) for r in points.collect()) == [(-2.5, 4, [], []), (1.0, 4, [0, 3], [2.0, -1.5])]
    assert broken.count() == 7


def test_line_ends_change_nothing(spark):
    # made-up deliveries of the same lines with each kind of line end
    full = ",".join(["7", "1.5", *[""] * 28, "-2"])
    lines = [deliveries.SCAN_HEADER, full, "", str(2**63 - 1) + full[1:], str(2**63) + full[1:], full + " ", full + "\r,"]
    points = ["1 1:2 3:4", "# note", "2 2:1 1:1"]
    for end in ("", "\n", "\r\n", "\r"):
        scans, broken = deliveries.parse_scan_lines(spark.createDataFrame([(x + end,) for x in lines], "line string"))
        assert sorted((r.row_no, r.worst_fractal_dimension) for r in scans.collect()) == [(7, -2.0), (2**63 - 1, -2.0)]
        assert sorted(r.reason for r in broken.collect()) == ["a field is not a number", "not 31 fields", "the row number is too large"]
        parsed, broken = deliveries.parse_point_lines(spark.createDataFrame([(x + end,) for x in points], "line string"), 4)
        assert [tuple(r) for r in parsed.collect()] == [(1.0, 4, [0, 2], [2.0, 4.0])] and broken.count() == 1
