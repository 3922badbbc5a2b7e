"""The top-level entries of JSON objects, with their values as they were written."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*").match
_TEXT = "utf-16"


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def decoder() -> json.JSONDecoder:
    """A strict decoder.  It can't be sent to other processes, so each batch makes one."""
    return json.JSONDecoder(parse_constant=_refuse)


def object_entries(text: str | None, json: json.JSONDecoder) -> list[tuple[str, str | None]] | None:
    """(key, value) of every entry in order, or None if ``text`` is no JSON object.

    Strings come without quotes and with escapes resolved, JSON null as None,
    and anything else as the piece of text that it is.
    """
    if text is None:
        return None
    try:
        at, found, mark = _SPACE(text).end(), [], "{"
        while text[at] == mark:
            at = _SPACE(text, at + 1).end()
            if text[at] == "}" and mark == "{":
                break
            key, at = json.raw_decode(text, at)
            at = _SPACE(text, at).end()
            if not isinstance(key, str) or text[at] != ":":
                return None
            start = _SPACE(text, at + 1).end()
            value, end = json.raw_decode(text, start)
            found.append((_whole(key), None if value is None else _whole(value) if isinstance(value, str)
                          else text[start:end]))
            at, mark = _SPACE(text, end).end(), ","
        return found if text[at] == "}" and _SPACE(text, at + 1).end() == len(text) else None
    except (ValueError, IndexError, RecursionError):
        return None


def _whole(text: str) -> str:
    """Half of a surrogate pair, which no text can hold, becomes U+FFFD."""
    return text.encode(_TEXT, "surrogatepass").decode(_TEXT, "replace")


def json_entries(text: Column) -> Column:
    """``array<struct<key, value>>`` of a JSON object's entries; of a repeated key the last.  Null for other texts."""
    @F.pandas_udf("array<struct<key:string,value:string>>")
    def entries(texts: pd.Series) -> pd.Series:
        strict = decoder()
        found = (object_entries(t, strict) for t in texts)
        return pd.Series([None if f is None else [{"key": k, "value": v} for k, v in dict(f).items()] for f in found],
                         dtype=object)

    return entries(text)


def put_entry(entries: Column, key: str, value: Column) -> Column:
    """The entries with ``key`` set to ``value``, sorted by key."""
    entry = F.struct(F.lit(key).alias("key"), value.cast("string").alias("value"))
    return F.array_sort(F.array_append(drop_entry(entries, key), entry))


def drop_entry(entries: Column, key: str) -> Column:
    """The entries without ``key``."""
    return F.filter(entries, lambda e: e["key"] != key)


def get_entry(entries: Column, key: str) -> Column:
    """The value of ``key``, or null."""
    return F.get(F.filter(entries, lambda e: e["key"] == key), F.lit(0))["value"]
