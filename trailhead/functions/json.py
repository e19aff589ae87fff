"""Strict, typed reads of schema-on-read JSON records held as VARIANT.

Vendor records may lack any field or carry it with the wrong type. A field read as text must really be a JSON
string, a number must really be a number, and so on; anything else reads as missing (NULL). Spark's
``variant_get`` coerces (``1`` becomes ``"1"``), so every read checks the value's type first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def path(*keys: str | int) -> str:
    """A variant path for a chain of object keys (str) and array indexes (int)."""
    out = "$"
    for k in keys:
        if isinstance(k, int):
            out += f"[{k}]"
        elif _IDENT.match(k):
            out += "." + k
        else:
            out += "['" + k.replace("'", "\\'") + "']"
    return out


def _p(keys: Sequence[str | int] | str) -> str:
    if isinstance(keys, str):
        return path(*keys.split(".")) if not keys.startswith("$") else keys
    return path(*keys)


def parse_object(text: Column) -> Column:
    """Parse JSON text into a VARIANT, or NULL unless the text is exactly one JSON object.

    ``try_parse_json`` accepts trailing junk after a value; a record is only taken when it starts with ``{``
    and ends with ``}``, which rejects junk and truncation.
    """
    shaped = F.startswith(F.ltrim(text), F.lit("{")) & F.endswith(F.rtrim(text), F.lit("}"))
    return F.when(shaped, F.try_parse_json(text))


def node(v: Column, keys) -> Column:
    """The VARIANT value at a path (NULL when absent)."""
    return F.try_variant_get(v, _p(keys), "variant")


def members(v: Column, *names: str | tuple) -> Column:
    """The named values of an object as a struct of VARIANTs, all read in one pass; absent ones are NULL.

    A tuple names an object and the values wanted of it. Looking up many fields one by one takes far longer, most of all
    when they are absent.
    """
    def typed(name: str | tuple) -> str:
        return f"`{name}`: variant" if isinstance(name, str) else f"`{name[0]}`: struct<{', '.join(map(typed, name[1:]))}>"

    return F.try_variant_get(v, "$", f"struct<{', '.join(map(typed, names))}>")


def kind(v: Column, keys=None) -> Column:
    """The type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID, ..."""
    x = v if keys is None else node(v, keys)
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return F.schema_of_variant(x) == F.lit("STRING")


def is_number(x: Column) -> Column:
    k = F.schema_of_variant(x)
    return k.isin(*_NUMERIC) | k.startswith("DECIMAL")


def is_object(x: Column) -> Column:
    return F.schema_of_variant(x).startswith("OBJECT")


def is_array(x: Column) -> Column:
    return F.schema_of_variant(x).startswith("ARRAY")


def as_str(x: Column) -> Column:
    """A VARIANT that is a JSON string, as text; NULL for any other type."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def jstr(v: Column, keys) -> Column:
    """Text at a path, only when the value there is a JSON string."""
    return as_str(node(v, keys))


def jnum(v: Column, keys) -> Column:
    """Number at a path as DOUBLE, only when the value there is a JSON number."""
    x = node(v, keys)
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def as_long(x: Column) -> Column:
    """A VARIANT number truncated toward zero to BIGINT; NULL for other types or out of range."""
    k = F.schema_of_variant(x)
    exact = F.try_variant_get(x, "$", "bigint")
    return (
        F.when(k.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), exact)
        .when(is_number(x), F.try_variant_get(x, "$", "double").try_cast("bigint"))
    )


def jlong(v: Column, keys) -> Column:
    """Number at a path truncated to BIGINT, only when the value there is a JSON number."""
    return as_long(node(v, keys))


def jbool(v: Column, keys) -> Column:
    """Boolean at a path, only when the value there is a JSON boolean."""
    x = node(v, keys)
    return F.when(F.schema_of_variant(x) == F.lit("BOOLEAN"), F.try_variant_get(x, "$", "boolean"))


def jobj(v: Column, keys) -> Column:
    """The object at a path as VARIANT, only when it is a JSON object."""
    x = node(v, keys)
    return F.when(is_object(x), x)


def jarr(v: Column, keys) -> Column:
    """The array at a path as ARRAY<VARIANT>, only when it is a JSON array."""
    x = node(v, keys)
    return F.when(is_array(x), F.try_variant_get(x, "$", "array<variant>"))


def jtext(v: Column, keys=None) -> Column:
    """Compact JSON text of the value at a path; the text ``null`` when absent.

    Payload fields that hold a whole subtree are always written, so an absent subtree still prints as ``null``.
    """
    x = v if keys is None else node(v, keys)
    return F.coalesce(F.to_json(x), F.lit("null"))
