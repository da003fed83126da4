"""Text, name-pattern and JSON payload helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_type(c) -> Column:
    """Event type as compared by reports: spaces trimmed, lower case."""
    return F.lower(F.trim(_col(c)))


def file_name(path) -> Column:
    """Last part of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell-style name pattern (``*`` and ``?``) to an anchored
    Java regular expression; every other character matches literally."""
    out = ["^"]
    for part in re.split(r"([*?])", pattern):
        if part == "*":
            out.append(".*")
        elif part == "?":
            out.append(".")
        elif part:
            out.append(r"\Q" + part.replace(r"\E", r"\E\\E\Q") + r"\E")
    out.append("$")
    return "(?s)" + "".join(out)


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_object(c) -> Column:
    """The payload parsed as a variant when it is a valid JSON object, else null.

    ``try_parse_json`` rejects cut-off, empty and duplicate-key documents;
    the cast to a map rejects arrays and scalars.
    """
    v = F.try_parse_json(_col(c))
    return F.when(_as_map(v).isNotNull(), v)


def json_keys(c) -> Column:
    """Top-level keys of a valid JSON object payload (each once), else null."""
    return F.map_keys(_as_map(F.try_parse_json(_col(c))))


def _field_type(obj: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant"))


def json_string(obj: Column, key: str) -> Column:
    """Top-level field ``key`` of a parsed object when it is a JSON string."""
    return F.when(_field_type(obj, key) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))


def json_number(obj: Column, key: str) -> Column:
    """Top-level field ``key`` of a parsed object as double when it is a JSON number."""
    t = _field_type(obj, key)
    is_number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, f"$.{key}", "double"))
