"""Partition specs written as text: parsing, checking and normalising.

A spec such as ``year=2024, month='01'`` names one value per partition key.
Spaces around keys and values and one pair of single quotes around a value
are removed; keys compare without case and must be exactly the table's
keys, each once; values must convert to the key's type.  The normalised
form lists ``k=v`` in table key order with converted values, so ``01`` and
``1`` name the same partition.

:func:`spec_values` does this inside Spark for a column of specs
(one per request row), given each row's table keys as an array of
``struct<name, type>``.  :func:`parse_spec` does the same for one spec in
Python, for single calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlake.functions.time import epoch_ntz

# Key types that need no parameters; decimal(p,s) keys convert as well.
CONVERTIBLE_TYPES = ["tinyint", "smallint", "int", "bigint", "float", "double", "string", "date", "boolean",
                     "timestamp", "timestamp_ntz"]

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MOMENT_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6})?)?)?$"


def _strip_quotes(v: Column) -> Column:
    return F.when(v.rlike("^'.*'$") & (F.length(v) >= 2), v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def key_text(v: Column, data_type: str) -> Column:
    """The one text that names a key value of ``data_type``, or null when ``v`` does not convert.

    ``4``, ``4.0`` and ``4.00`` all give ``4.00`` for a decimal(10,2) key.  Moments are read
    and written as UTC.  It is the text that a partition's folder and listing carry.
    """
    if data_type == "string":
        return F.when(v != "", v)
    if data_type == "date":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), v.try_cast("date").cast("string"))
    if data_type == "boolean":
        return F.lower(v).try_cast("boolean").cast("string")
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.when(v.rlike(MOMENT_RE), v.try_cast("timestamp_ntz").cast("string"))
    if data_type in ("float", "double"):
        # Adding zero turns -0.0, which equals 0.0, into it.
        return F.when(v.rlike(NUMBER_RE), (v.try_cast(data_type) + F.lit(0).cast(data_type)).cast("string"))
    if data_type.startswith("decimal"):
        return F.when(v.rlike(NUMBER_RE), v.try_cast(data_type).cast("string"))
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(data_type).cast("string"))


def stored_key_text(key: str, data_type: str) -> Column:
    """:func:`key_text` of a key column's typed values, as a partition listing shows them."""
    c = F.col(key)
    if data_type == "timestamp":
        c = F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_ntz())
    return F.coalesce(c.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))


def typed_key(text: str, data_type: str) -> Column:
    """A constant of ``data_type`` from its :func:`key_text`, to compare a key column with."""
    return F.lit(f"{text}Z" if data_type == "timestamp" else text).cast(data_type)


def _convert(value: Column, type_name: Column, types: list[str]) -> Column:
    """Converted value rendered as text, or null when it does not convert."""
    out = F.lit(None).cast("string")
    for t in types:
        out = F.when(type_name == t, key_text(value, t)).otherwise(out)
    return out


def spec_values(spec: Column, keys: Column, sep: str, types: list[str] | None = None) -> Column:
    """Converted values of a spec in table key order (``array<string>``), or
    null when the spec is not valid for ``keys``.

    ``keys`` is an array of ``struct<name string, type string>`` in table
    order; ``types`` are the types that occur in it, if there are others than
    ``CONVERTIBLE_TYPES``.  Every step uses Spark's higher-order functions, so specs of any
    number of rows are checked on the executors.
    """
    pairs = F.transform(
        F.split(spec, sep),
        lambda p: F.struct(
            F.lower(F.trim(F.substring_index(p, "=", 1))).alias("k"),
            _strip_quotes(F.trim(p.substr(F.instr(p, "=") + 1, F.length(p)))).alias("v"),
            (F.instr(p, "=") > 0).alias("eq"),
        ),
    )
    names = F.transform(keys, lambda k: F.lower(k["name"]))
    given = F.transform(pairs, lambda p: p["k"])
    shape_ok = (
        F.forall(pairs, lambda p: p["eq"])
        & (F.size(given) == F.size(F.array_distinct(given)))
        & (F.size(given) == F.size(names))
        & (F.size(F.array_except(given, names)) == 0)
    )
    converted = F.transform(
        keys,
        lambda k: _convert(
            F.get(F.transform(F.filter(pairs, lambda p: p["k"] == F.lower(k["name"])), lambda p: p["v"]), 0),
            k["type"],
            types or CONVERTIBLE_TYPES,
        ),
    )
    all_converted = F.forall(converted, lambda c: c.isNotNull())
    return F.when(spec.isNotNull() & keys.isNotNull() & shape_ok & all_converted, converted)


def spec_text_column(keys: Column, values: Column) -> Column:
    """``k=v/k=v`` text of converted values in key order (null if values is null)."""
    return F.when(
        values.isNotNull(),
        F.array_join(
            F.zip_with(keys, values, lambda k, v: F.concat(k["name"], F.lit("="), v)), "/"
        ),
    )


def parse_spec(spec: str, keys: list[tuple[str, str]], sep: str = ",") -> dict:
    """Check one spec against ``keys`` (name, type); returns ``{name: value}``.

    Raises ``ValueError`` on a missing, repeated or unknown key or a whole
    number or text that does not convert; values of other types stay as given.
    """
    pairs = {}
    for part in (spec or "").split(sep):
        if "=" not in part:
            raise ValueError(f"not a key=value pair: {part!r}")
        k, v = part.split("=", 1)
        k, v = k.strip().lower(), v.strip()
        if len(v) >= 2 and v.startswith("'") and v.endswith("'"):
            v = v[1:-1]
        if k in pairs:
            raise ValueError(f"key given twice: {k}")
        pairs[k] = v
    wanted = {n.lower(): (n, t) for n, t in keys}
    if set(pairs) != set(wanted):
        raise ValueError(f"spec keys {sorted(pairs)} are not the partition keys {sorted(wanted)}")
    out = {}
    for k, v in pairs.items():
        name, t = wanted[k]
        if t in ("tinyint", "smallint", "int", "bigint"):
            if not v.lstrip("+-").isdigit():
                raise ValueError(f"{name}={v!r} is not a whole number")
            out[name] = int(v)
        elif t == "string":
            if v == "":
                raise ValueError(f"{name} is empty")
            out[name] = v
        else:
            out[name] = v
    return out


def spec_text(values: dict, keys: list[tuple[str, str]]) -> str:
    return "/".join(f"{n}={values[n]}" for n, _ in keys)
