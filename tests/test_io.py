"""CSV and JDBC round trips on rows built here."""

import uuid

import pytest
from tallyhouse.session import workspace
from tallyhouse.sinks import export_csv, write_report
from tallyhouse.sources import read_csv_text, read_csv_text_with_position

# Feed rows made up for the test: quotes, commas, spaces, an empty field and the text \N.
FEED = [
    ("t1", "1", "p1", "actor", "\\N", '["Ann, \"the\" one"]'),
    ("t1", "2", "p2", "writer ", "", "\\N"),
    ("t2", "1", "p3", "", " lead ", '["B"]'),
    ("t2", "2", "p4", "Actor", "x,y", ""),
]
COLUMNS = ["title_id", "ordering", "person_id", "category", "job", "characters"]


def test_text_csv_round_trip(spark):
    path = workspace(spark, "feed")
    df = spark.createDataFrame(FEED, ", ".join(f"{c} string" for c in COLUMNS))
    export_csv(df.coalesce(1), path, header=True)
    back = read_csv_text(spark, path)
    assert back.columns == COLUMNS
    assert sorted(tuple(r) for r in back.collect()) == sorted(FEED)
    text = "".join(open(p).read() for p in _parts(path))
    assert "\r" not in text and '"Ann, ""the"" one"' in text


def test_positions_follow_file_order(spark):
    path = workspace(spark, "feed")
    df = spark.createDataFrame(FEED, ", ".join(f"{c} string" for c in COLUMNS))
    export_csv(df.coalesce(1), path, header=True)
    back = read_csv_text_with_position(spark, path).orderBy("position")
    assert [r["person_id"] for r in back.collect()] == ["p1", "p2", "p3", "p4"]


def test_report_is_one_ordered_file(spark):
    path = workspace(spark, "report")
    df = spark.createDataFrame([("b", 2, 2), ("a", 5, 1), ("c", 1, 3)], "occupation string, count bigint, rank int")
    write_report(df.repartition(3), path, ["rank"], columns=["occupation", "count"])
    parts = _parts(path)
    assert len(parts) == 1
    assert open(parts[0]).read() == "occupation,count\na,5\nb,2\nc,1\n"


def _parts(path):
    import glob
    local = path.replace("file:", "")
    return sorted(p for p in glob.glob(f"{local}/part-*"))
