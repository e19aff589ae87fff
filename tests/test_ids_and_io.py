"""Event ids, the JSON-lines sink and reading event lines back."""

import datetime as dt
import json

from pyspark.sql import functions as F

from trailhead.functions.text import event_id
from trailhead.operators.io import event_lines, read_events, write_events
from trailhead.session import new_run_dir


def test_known_vector(spark):
    df = spark.createDataFrame([("okta:uuid:abc123-def456",)], "seed string")
    got = df.select(event_id(F.col("seed"), F.lit(0)).alias("id")).first()["id"]
    assert got == "97ca93c099914bf8baa97d460708c72caacd61ae9c5e05a1873b4738233460f1"


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(200).select(F.concat(F.lit("seed-"), F.col("id").cast("string")).alias("seed"))
    a = df.select(event_id(F.col("seed"), F.lit(1)).alias("id")).collect()
    b = df.repartition(7).select(event_id(F.col("seed"), F.lit(1)).alias("id")).collect()
    assert sorted(r["id"] for r in a) == sorted(r["id"] for r in b)


def test_jsonl_round_trip(spark):
    rows = [
        ("i1", "okta", "login", "", dt.datetime(2024, 3, 1, 1, 2, 3, 456789), "o", '{"raw":{"k":"<v>&"},"n":1}'),
        ("i2", "okta", "login", "bob", dt.datetime(2024, 3, 1), "o", '{"raw":{}}'),
    ]
    df = spark.createDataFrame(rows, "id string, source string, type string, actor string, timestamp timestamp, "
                                     "org string, payload string")
    out = new_run_dir(spark, "test-lines")
    write_events(df, out)
    lines = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert all(set(line) == {"id", "source", "type", "actor", "timestamp", "org", "payload"} for line in lines)
    stamps = {line["id"]: line["timestamp"] for line in lines}
    assert stamps["i1"] == "2024-03-01T01:02:03.456789Z" and stamps["i2"] == "2024-03-01T00:00:00.000000Z"
    back = {r["id"]: r for r in read_events(spark, out).collect()}
    assert back["i1"]["timestamp"] == dt.datetime(2024, 3, 1, 1, 2, 3, 456789)
    assert json.loads(back["i1"]["payload"]) == {"raw": {"k": "<v>&"}, "n": 1}
    assert back["i1"]["actor"] == "" and back["i2"]["actor"] == "bob"


def test_event_lines_keep_payloads_as_written_and_stay_one_object_a_line(spark):
    # Payloads made up for the test: some are no JSON, or more than one value.
    payloads = {
        '{"n":1.10,"b":2}': '{"n":1.10,"b":2}', '{"a":\n "it\'s"}': '{"a":"it\'s"}', "{'a':1}": "{}", "": "{}", None: "{}",
        '{"a":': "{}", "5": "5", '{"a":"x]"}': '{"a":"x]"}', '{"a":1}}': '{"a":1}', '{"a":"\tb"}': "{}",
    }
    event = ["'i' AS id", "'s' AS source", "'t' AS type", "'a' AS actor", "TIMESTAMP '2024-03-01' AS timestamp", "'o' AS org"]
    events = spark.createDataFrame([(p,) for p in payloads], "payload string").selectExpr(*event, "payload")
    lines = [r["value"] for r in event_lines(events).collect()]
    assert all(len(json.loads(line)) == 7 and "\n" not in line for line in lines)
    assert [line.split(',"payload":')[1][:-1] for line in lines] == list(payloads.values())
