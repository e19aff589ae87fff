"""Credential redaction: depth, case, arrays, embedded JSON text, non-JSON text, idempotence.

Every credential value in this module is made up for the test.
"""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailhead.operators.redact import CREDENTIAL_KEYS, EMBEDDED_KEYS, REDACTED, redact_column, redact_text, screen

KEYS = frozenset(CREDENTIAL_KEYS)
EMB = frozenset(k.lower() for k in EMBEDDED_KEYS)


def test_nested_case_insensitive_and_arrays():
    # Made-up credentials for the test.
    doc = {"a": {"SessionToken": "tok", "list": [{"secretaccesskey": {"deep": 1}}, 3]},
           "accessKeyId": "AKIAEXAMPLE", "n": 1.5}
    text, hits = redact_text(json.dumps(doc), KEYS, EMB)
    out = json.loads(text)
    assert hits == 2
    assert out["a"]["SessionToken"] == REDACTED
    assert out["a"]["list"][0]["secretaccesskey"] == REDACTED
    assert out["accessKeyId"] == "AKIAEXAMPLE" and out["n"] == 1.5


def test_embedded_json_and_non_json():
    inner = json.dumps({"responseElements": {"credentials": {"sessionToken": "abc"}}})
    text, hits = redact_text(json.dumps({"CloudTrailEvent": inner}), KEYS, EMB)
    assert hits == 1
    assert json.loads(json.loads(text)["CloudTrailEvent"])["responseElements"]["credentials"]["sessionToken"] == REDACTED
    raw = json.dumps({"CloudTrailEvent": "sessionToken=abc not json"})
    text2, hits2 = redact_text(raw, KEYS, EMB)
    assert hits2 == 0 and text2 == raw


def test_embedded_text_without_credentials_stays_as_it_is():
    raw = json.dumps({"CloudTrailEvent": '{ "a": 1,\n "b": [ ] }', "sessionToken": "made up"})
    text, hits = redact_text(raw, KEYS, EMB)
    assert hits == 1 and json.loads(text)["CloudTrailEvent"] == json.loads(raw)["CloudTrailEvent"]


def test_escaped_key_is_found():
    raw = '{"session\\u0054oken": "x"}'
    text, hits = redact_text(raw, KEYS, EMB)
    assert hits == 1 and json.loads(text)["sessionToken"] == REDACTED


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda kids: st.lists(kids, max_size=4)
    | st.dictionaries(st.sampled_from(["a", "b", "SessionToken", "secretAccessKey", "x"]), kids, max_size=4),
    max_leaves=12,
)


@settings(max_examples=150, deadline=None)
@given(json_values)
def test_idempotent_and_nothing_survives(doc):
    text, _ = redact_text(json.dumps(doc), KEYS, EMB)
    again, hits = redact_text(text, KEYS, EMB)
    assert json.loads(again) == json.loads(text)

    def walk(v):
        if isinstance(v, dict):
            for k, sub in v.items():
                if k.lower() in KEYS:
                    assert sub == REDACTED
                else:
                    walk(sub)
        elif isinstance(v, list):
            for sub in v:
                walk(sub)

    walk(json.loads(text))


def test_spark_column_matches_python(spark):
    # Made-up credentials for the test.
    rows = [('{"a":1}',), ('{"x":{"sessionToken":"s"}}',), ("not json",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(redact_column(df["t"]).alias("r")).collect()
    assert out[0]["r"]["text"] == '{"a":1}' and out[0]["r"]["hits"] == 0
    assert json.loads(out[1]["r"]["text"]) == {"x": {"sessionToken": REDACTED}} and out[1]["r"]["hits"] == 1
    assert out[2]["r"]["text"] == "not json"


def test_unpaired_surrogate_escape_survives():
    # Made-up credential for the test.
    raw = '{"note": "\\ud800 x", "SessionToken": "t"}'
    text, hits = redact_text(raw, KEYS, EMB)
    text.encode("utf-8")
    assert hits == 1 and json.loads(text)["note"] == json.loads(raw)["note"]


def test_deep_and_cut_off_records_keep_no_credential_and_numbers_stay():
    # Made-up credentials for the test, in a very deep record and in one that is deliberately cut off.
    deep = '{"a":' * 20_000 + '{"sessionToken":"s3cret"}' + "}" * 20_000
    text, hits = redact_text(deep, KEYS, EMB)
    assert hits == 1 and "s3cret" not in text and len(text) == len(deep) + len(REDACTED) - len("s3cret")
    for cut in ('{"x":1,"sessionToken":"s3cr', '{"sessionToken":{"a":["s3cr', '{"sessionToken":"s3cr\\'):
        text, hits = redact_text(cut, KEYS, EMB)
        assert hits == 1 and "s3cr" not in text
    text, _ = redact_text('{"n":1e400,"m":0.12345678901234567890123,"sessionToken":5}', KEYS, EMB)
    assert text == '{"n":1e400,"m":0.12345678901234567890123,"sessionToken":"[REDACTED]"}'


def test_records_without_credentials_are_told_by_plain_searches(spark):
    """A regular expression that ignores case took a third of the time of every feed. The record is made up."""
    rows = spark.createDataFrame([('{"a": {"SECRETaccessKEY": "made up"}}',), ('{"a": 1}',), (None,)], "record string")
    flagged = rows.select("record", screen(F.col("record")).alias("hit"))
    assert [r["hit"] for r in flagged.collect()] == [True, False, False]
    assert "rlike" not in flagged._jdf.queryExecution().toString().lower()


def test_screen_takes_whole_keys_in_any_case_only(spark):
    # Records made up for the test; their values are no credentials.
    texts = {'{"SESSIONtoken":1}': True, '{"secretAccessKey":1}': True, '{"cloudTrailEvent":""}': True, '{"accessKeyId":1}': False,
             '{"token":"key"}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(screen(F.col("text")).alias("flagged")).collect()
    assert [r["flagged"] for r in rows] == list(texts.values())
