"""Credential redaction at any depth of a retained record.

Any value (string, number, object or array) stored under a key equal to ``sessionToken`` or ``secretAccessKey``,
ignoring case and at any depth including inside arrays, becomes ``"[REDACTED]"``. Text is parsed only under an
*embedded* key (by default ``CloudTrailEvent``, which carries a whole record as JSON text); embedded text that is
not JSON is left alone. Other keys such as ``accessKeyId`` are untouched.

Spark expressions cannot recurse through JSON of unknown depth, so the scan is a vectorized Arrow UDF. It only
reads rows that a native text search flags as possibly holding a credential key (or a ``\\u``
escape that could spell one); every other row goes through the Python step as a null and keeps its text.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

try:
    from pyspark import cloudpickle

    # Ship this module's code with the UDF, so Python workers need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

# Object keys whose values are live credentials, compared in lower case.
CREDENTIAL_KEYS = ("sessiontoken", "secretaccesskey")
# Keys whose string values hold a whole record as JSON text.
EMBEDDED_KEYS = ("CloudTrailEvent",)
REDACTED = "[REDACTED]"

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*(?:"|\\?$)'
# A string with the colon that makes it a key, if any; a cut-off string ends with the text.
_STRING_OR_KEY = re.compile(rf"({_STRING})(\s*:\s*)?", re.DOTALL)
_STRING_OR_BRACKET = re.compile(rf"{_STRING}|[\[\]{{}}]", re.DOTALL)
_STRING_OR_SPACE = re.compile(rf"({_STRING})|\s+", re.DOTALL)
_PLAIN_VALUE = re.compile(r"[^\s,\]}]*")


def _quoted(text: str) -> str:
    """``text`` as a JSON string. An unpaired surrogate cannot be UTF-8, so such text is written in ASCII escapes."""
    out = json.dumps(text, ensure_ascii=False)
    try:
        out.encode("utf-8")
    except UnicodeEncodeError:
        out = json.dumps(text)
    return out


def _unquoted(token: str) -> str | None:
    """The text of a JSON string token; None for one that is cut off or malformed."""
    try:
        return json.loads(token, strict=False)
    except ValueError:
        return None


def _value_end(text: str, at: int) -> int:
    """Where the JSON value that starts at ``at`` ends; the end of the text if it is cut off."""
    if text[at : at + 1] not in ("{", "["):
        string = _STRING_OR_KEY.match(text, at)
        return string.end(1) if string else _PLAIN_VALUE.match(text, at).end()
    depth = 0
    for found in _STRING_OR_BRACKET.finditer(text, at):
        depth += {"{": 1, "[": 1, "}": -1, "]": -1}.get(found[0], 0)
        if depth == 0:
            return found.end()
    return len(text)


def _redact_embedded(token: str, keys: frozenset[str], embedded: frozenset[str]) -> tuple[str, int]:
    """A string token that holds a record as text, redacted. Text without a credential stays as it is, spaces included;
    JSON with one is written compactly."""
    inner = _unquoted(token)
    red, hits = (None, 0) if inner is None else redact_text(inner, keys, embedded)
    if not hits:
        return token, 0
    try:
        json.loads(inner)
    except RecursionError:
        pass
    except ValueError:
        return _quoted(red), hits
    return _quoted(_STRING_OR_SPACE.sub(lambda m: m[1] or "", red)), hits


def redact_text(text: str, keys: frozenset[str], embedded: frozenset[str]) -> tuple[str, int]:
    """Redact JSON text and count the replaced values.

    The text is scanned for keys rather than decoded, so records of any depth and records that were cut off are
    redacted too, and everything else in them, numbers included, stays as it was written.
    """
    out, hits, copied, at = [], 0, 0, 0
    while found := _STRING_OR_KEY.search(text, at):
        at = found.end()
        if found[2] is None:
            continue
        key = found[1][1:-1]
        if "\\" in key:
            key = _unquoted(found[1]) or key
        key = key.lower()
        if key in keys:
            end, new, n = _value_end(text, at), f'"{REDACTED}"', 1
        elif key in embedded and text[at : at + 1] == '"':
            end = _value_end(text, at)
            new, n = _redact_embedded(text[at:end], keys, embedded)
        else:
            continue
        out += [text[copied:at], new]
        copied = at = end
        hits += n
    return "".join([*out, text[copied:]]), hits


def _make_udf(keys: Sequence[str], embedded: Sequence[str]):
    key_set = frozenset(k.lower() for k in keys)
    emb_set = frozenset(k.lower() for k in embedded)
    schema = StructType([StructField("text", StringType()), StructField("hits", IntegerType())])

    @F.pandas_udf(schema)
    def _redact(texts: pd.Series) -> pd.DataFrame:
        out_text = []
        out_hits = []
        for t in texts:
            if t is None or (isinstance(t, float) and math.isnan(t)):
                out_text.append(None)
                out_hits.append(0)
                continue
            r, n = redact_text(t, key_set, emb_set)
            out_text.append(r)
            out_hits.append(n)
        return pd.DataFrame({"text": out_text, "hits": pd.Series(out_hits, dtype="int32")})

    return _redact


def _holds(low: Column, key: str) -> Column:
    """Whether lower-cased text contains ``key``. Its end from a rare letter on is searched first, as that takes less time."""
    rare = next((key.index(c) for c in "jqxzk" if c in key), 0)
    return F.contains(low, F.lit(key[rare:])) & F.contains(low, F.lit(key)) if rare else F.contains(low, F.lit(key))


def screen(text: Column, keys: Iterable[str] = CREDENTIAL_KEYS, embedded: Iterable[str] = EMBEDDED_KEYS) -> Column:
    """Native pre-check: can this JSON text hold a credential or embedded key? (No false negatives.)

    A key spelled with a ``\\u`` escape is caught by flagging every escape. Plain searches in the lower-cased text take a
    fraction of the time of a regular expression that ignores case.
    """
    low = F.lower(text)
    hit = F.contains(low, F.lit("\\u"))
    for key in (*keys, *embedded):
        hit = hit | _holds(low, key.lower())
    return F.coalesce(hit, F.lit(False))


def redact_column(
    text: Column,
    keys: Sequence[str] = CREDENTIAL_KEYS,
    embedded: Sequence[str] = EMBEDDED_KEYS,
) -> Column:
    """A struct ``(text, hits)``: the redacted JSON text of a record and the count of replaced values.

    Rows the native screen clears go through Python as nulls: they keep their text and report zero hits.
    """
    udf = _make_udf(keys, embedded)
    res = udf(F.when(screen(text, keys, embedded), text))
    return F.struct(F.coalesce(res["text"], text).alias("text"), res["hits"].alias("hits"))


def redact_credentials(
    df: DataFrame,
    col: str,
    keys: Sequence[str] = CREDENTIAL_KEYS,
    embedded: Sequence[str] = EMBEDDED_KEYS,
    hits_col: str | None = None,
) -> DataFrame:
    """Replace column ``col`` (JSON text) with its redacted text; optionally add the hit count."""
    tmp = "_redacted"
    out = df.withColumn(tmp, redact_column(F.col(col), keys, embedded))
    out = out.withColumn(col, F.col(f"{tmp}.text"))
    if hits_col:
        out = out.withColumn(hits_col, F.col(f"{tmp}.hits"))
    return out.drop(tmp)
