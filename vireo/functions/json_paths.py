"""Leaves of JSON objects with unknown keys, as (path, value) pairs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|\s+')
_DECODER = json.JSONDecoder()
_LEAVES = ArrayType(StructType().add("path", StringType()).add("value", StringType()))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _storable(text: str) -> str:
    """Halves of surrogate pairs, which escapes may spell but UTF-8 cannot hold, become '?'."""
    return text.encode("utf-8", "replace").decode("utf-8")


def leaves(text: str | None) -> Iterator[tuple[str, str]]:
    """Dotted path and value of every key that does not lead to a filled object.

    Strings give their text, other values what is written, without white space between
    its parts.  Text that is no JSON object, or is nested too deeply to parse, has no leaves.
    """
    try:
        if not isinstance(json.loads(text or "", parse_constant=_no_constant), dict):
            return
    except (ValueError, RecursionError):
        return
    text = _STRING_OR_SPACE.sub(lambda m: m[1] or "", text)
    at, path = 0, []
    while at < len(text):
        if text[at] == "}":
            at += 1
            if path:
                path.pop()
        elif text[at] in "{,":
            at += 1
        else:
            key, at = _DECODER.raw_decode(text, at)
            at += 1
            if text[at] == "{" and text[at + 1] != "}":
                path.append(key)
                continue
            value, end = _DECODER.raw_decode(text, at)
            yield _storable(".".join([*path, key])), _storable(value if isinstance(value, str) else text[at:end])
            at = end


@F.pandas_udf(_LEAVES)
def json_leaves(texts: pd.Series) -> pd.Series:
    """``leaves`` of a text column."""
    return texts.map(lambda text: [{"path": p, "value": v} for p, v in leaves(text)])
