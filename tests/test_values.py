"""Values of filters, marks and reports, on rows made up for the tests or worked out again from the events."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.operators.marks import file_high_water
from trailhead.operators.sets import union_sources
from trailhead.sources.archive import list_trail_files
from trailhead.streaming.archive import ARCHIVE_SCHEMA

T = dt.datetime


def test_next_file_marks(spark):
    files = spark.createDataFrame([("1", T(2024, 3, 2)), ("1", T(2024, 3, 5)), ("2", T(2024, 3, 1))], "account string, file_modified timestamp")
    old = spark.createDataFrame([("2", T(2024, 3, 4)), ("3", T(2024, 3, 3))], "account string, mark_ts timestamp")
    marks = lambda *a: {r["account"]: r["mark_ts"].day for r in file_high_water(*a).collect()}
    assert marks(files) == {"1": 5, "2": 1} and marks(files, old) == {"1": 5, "2": 4, "3": 3}


def test_union_keeps_repeats_and_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2, True)], "s string, n int, more boolean")
    assert sorted(map(tuple, union_sources(a, None, b).collect()), key=str) == [(1, "x", None), (1, "x", None), (2, "y", True)]


def test_archive_files_are_listed_from_since_else_the_mark_else_the_last_day(spark):
    path = lambda day, kind="CloudTrail": f"AWSLogs/111111111111/{kind}/us-east-1/2024/03/{day:02d}/f.json.gz"
    rows = [(path(d), T(2024, 3, d, 12), 0, "{}") for d in (8, 9, 10)] * 2 + [(path(10, "CloudTrail-Digest"), T(2024, 3, 10), None, "{}")]
    trail = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    days = lambda **given: sorted(r["day"].day for r in list_trail_files(trail, "2024-03-10T23:00:00Z", **given).collect())
    assert days() == [10] and days(since="2024-03-09T00:00:00Z") == [9, 10]
    assert days(mark="2024-03-08T12:00:00Z") == [9, 10] and days(since="2024-03-01T00:00:00Z", mark="2024-03-09T12:00:00Z") == [10]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_members_of_an_object_are_read_in_one_pass(spark):
    texts = ['{"a":"x","b":{"c":1,"d":null},"z":0}', '{"a":7,"b":"no object"}', '{"b":{"c":{"e":[1]}}}', "{}", "[1]", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    read = rows.withColumn("o", J.members(F.try_parse_json("text"), "a", ("b", "c", "d")))
    shown = read.select(
        F.col("o").isNotNull(), J.as_str(F.col("o.a")), F.to_json("o.a"), F.to_json("o.b.c"), F.to_json("o.b.d")
    )
    assert [tuple(r) for r in shown.orderBy("i").collect()] == [
        (True, "x", '"x"', "1", "null"), (True, None, "7", None, None), (True, None, None, '{"e":[1]}', None),
        (True, None, None, None, None), (False, None, None, None, None), (False, None, None, None, None),
    ]
