"""Parsers for headerless landing files, given as lines.

Every parser takes a DataFrame of ``path, line_no, line`` (one row per line
of a file, as :func:`partlake.sources.files.read_text_lines` produces) and
returns typed rows.  Parsing is done with built-in string functions only,
so it runs inside whole-stage code generation on the executors and never
looks at more than one line at a time: files of any size split freely.

Bad lines are kept and flagged rather than dropped, so that a load can
quarantine them with their path and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for SQL NULL in a delimited field.
NULL_TOKEN = "\\N"
# A field that is a whole number, optionally signed.
WHOLE_NUMBER_RE = r"^[+-]?[0-9]+\z"
# A field that is a plain decimal number, optionally signed.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# One comma-led CSV field: a double-quoted field ending at a comma or the
# line end, else everything up to the next comma.  Lines are matched with a
# comma in front so that every field, empty ones included, consumes a comma.
CSV_FIELD_RE = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'

SALES_COLUMNS = [("id", "bigint"), ("product", "string"), ("amount", "double"), ("sale_date", "string")]


def strip_line(line) -> Column:
    """Remove a byte order mark at the start and a carriage return at the end."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def split_csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of unquoted field texts."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_RE), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?:[^"]|"")*"$'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def whole_number(field: Column) -> Column:
    """Trimmed field as bigint when it is a whole number within 64 bits, else null."""
    t = F.trim(field)
    return F.when(t.rlike(WHOLE_NUMBER_RE), t.try_cast("bigint"))


def decimal_number(field: Column) -> Column:
    """Trimmed field as double when it is a finite plain decimal, else null."""
    t = F.trim(field)
    value = F.when(t.rlike(DECIMAL_NUMBER_RE), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _unless_null_token(field: Column) -> Column:
    return F.when(field != F.lit(NULL_TOKEN), field)


def _failed(field: Column, value: Column, empty_ok: bool) -> Column:
    present = field.isNotNull() & (field != F.lit(NULL_TOKEN))
    if empty_ok:
        present = present & (field != F.lit(""))
    return F.coalesce(present & value.isNull(), F.lit(False))


def declared_value(field: Column, data_type: str) -> Column:
    """A field's text as a value of a declared column type, or null when it does not convert.

    Text stays exactly as it is.  Numbers are plain decimals within the type's range, spaces
    around them aside; decimals are rounded half up to their scale.  Dates start with the
    year; moments without a zone are UTC.  Arrays, maps and structs are written as JSON.
    """
    if data_type == "string" or data_type.startswith(("varchar", "char")):
        return field
    if data_type == "double":
        return decimal_number(field)
    t = F.trim(field)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return whole_number(field).try_cast(data_type)
    if data_type == "float" or data_type.startswith("decimal"):
        value = F.when(t.rlike(DECIMAL_NUMBER_RE), t.try_cast(data_type))
        return value if data_type != "float" else F.when(F.abs(value) < float("inf"), value)
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        dated = F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$"), t)
        if data_type == "timestamp":
            zoned = dated.rlike(r":.*(Z|UTC|[+-][0-9]{1,2}(:?[0-9]{2})?)\s*$")
            dated = F.when(zoned, dated).when(dated.contains(":"), F.concat(dated, F.lit("Z"))).otherwise(
                F.concat(dated, F.lit(" 00:00:00Z")))
        return dated.try_cast(data_type)
    if data_type == "boolean":
        return F.lower(t).try_cast("boolean")
    if data_type == "binary":
        return field.cast("binary")
    return F.from_json(field, data_type)


def parse_declared_lines(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Parse headerless CSV lines by position into ``columns`` (name, type) as a table declares them.

    Columns of ``lines`` other than ``path, line_no, line`` pass through.

    Returns ``path, line_no``, the declared columns and ``bad``.  Missing fields are null and
    extra ones dropped.  ``\\N`` is null, and so is a field that does not convert.  ``bad``
    marks a wrong field count or a non-empty field that does not convert.  Empty lines are
    skipped.
    """
    extra = [c for c in lines.columns if c not in ("path", "line_no", "line")]
    staged = (
        lines.select("path", "line_no", *extra, strip_line("line").alias("_text"))
        .where(F.col("_text") != "")
        .select("path", "line_no", *extra, split_csv_fields(F.col("_text")).alias("_f"))
    )
    bad, values = F.size("_f") != len(columns), []
    for i, (name, data_type) in enumerate(columns):
        field = F.get(F.col("_f"), i)
        value = declared_value(_unless_null_token(field), data_type)
        if data_type != "string":
            bad = bad | _failed(field, value, empty_ok=True)
        values.append(value.alias(name))
    return staged.select("path", "line_no", *extra, *values, bad.alias("bad"))


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse sales CSV lines (``id,product,amount,sale_date``) by :func:`parse_declared_lines`.

    Returns ``path, line_no, id, product, amount, sale_date, bad``.  ``product`` and
    ``sale_date`` keep their exact text.
    """
    return parse_declared_lines(lines, SALES_COLUMNS)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse event lines ``user_id,event_type,<payload>,timestamp``.

    The payload is unquoted JSON that may itself hold commas, so it is
    everything between the second comma and the last one, kept whole.
    Returns ``path, line_no, user_id, event_type, event_data, timestamp, bad``.
    """
    extra = [c for c in lines.columns if c not in ("path", "line_no", "line")]
    staged = lines.select("path", "line_no", *extra, strip_line("line").alias("_t")).where(F.col("_t") != "")
    t = F.col("_t")
    commas = F.length(t) - F.length(F.regexp_replace(t, ",", ""))
    first = F.substring_index(t, ",", 1)
    after_first = t.substr(F.length(first) + 2, F.length(t))
    second = F.substring_index(after_first, ",", 1)
    last = F.substring_index(t, ",", -1)
    # Everything after the second comma, minus the last field and its comma.
    middle_start = F.length(first) + F.length(second) + 3
    middle_len = F.length(t) - F.length(last) - 1 - middle_start + 1
    payload = t.substr(middle_start, middle_len)
    user_field = _unless_null_token(first)
    ts_field = F.when(commas >= 3, _unless_null_token(last))
    user_id = whole_number(user_field)
    ts = whole_number(ts_field)
    bad = (
        (commas < 3)
        | _failed(first, user_id, empty_ok=False)
        | _failed(F.when(commas >= 3, last), ts, empty_ok=False)
    )
    return staged.select(
        "path",
        "line_no",
        *extra,
        user_id.alias("user_id"),
        F.when(commas >= 2, second).alias("event_type"),
        F.when(commas >= 3, payload).alias("event_data"),
        ts.alias("timestamp"),
        bad.alias("bad"),
    )


def raw_log_lines(lines: DataFrame, message_column: str = "message") -> DataFrame:
    """Raw log lines as rows whose only filled column is ``message_column``.

    Lines are kept exactly, blank ones included; the caller names the target
    column and the table's other data columns are left null.
    """
    extra = [c for c in lines.columns if c not in ("path", "line_no", "line")]
    return lines.select("path", "line_no", *extra, F.col("line").alias(message_column))


def file_date_keys(path: Column, pattern: str) -> list[Column]:
    """Integer keys captured from a landing file name, e.g. ``sales_2024_01_3.csv``.

    ``pattern`` is a regular expression applied to the file name with one
    capture group per key.
    """
    name = F.substring_index(path, "/", -1)
    groups = pattern.count("(")
    return [F.regexp_extract(name, pattern, i + 1).try_cast("int") for i in range(groups)]
