"""Reading HR CSV drops delivered as lines of text.

A drop is a folder of CSV files, one per table kind (``employees.csv``,
``attrition_log.csv``, ``engagement.csv``, ``performance.csv``), stored as
rows of (file_name, line_no, line). Line 1 of each file is its header; the
columns of the data lines are bound to the declared schema by header name,
in any order, and never inferred.

Parsing stays in Spark expressions: a quote-aware split on commas, per-field
unquoting, missing-value tokens, and typed checks. A line is bad when its
field count differs from the header's, its quoting is broken, or a present
value fails its declared type; bad lines go to a quarantine table with a
reason instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffscope import schema as S
from staffscope.operators.joins import skew_safe_join

# One field after its leading comma: a complete quoted field (quotes inside
# doubled) or a run without commas and quotes. Possessive quantifiers keep
# the scan linear in the line length, with no backtracking.
FIELD_TOKEN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
# A complete quoted field.
QUOTED_FIELD = r'^"(?:[^"]++|"")*+"$'
BYTE_ORDER_MARK = "\ufeff"
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
# Casting alone would also take a trailing f or d for part of a number.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble the quotes inside."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """A CSV line as an array of raw (still quoted) fields.

    A comma is put in front of the line so that every field, the first one
    included, is matched together with the comma before it.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)


def broken_quoting(raw_fields: Column, line: Column) -> Column:
    """True when the fields do not cover the whole line.

    Text the tokenizer had to skip (a stray or unclosed quote) makes the
    fields, joined by commas, differ from the line.
    """
    return F.array_join(raw_fields, ",") != line


def with_file_parts(raw: DataFrame) -> DataFrame:
    """Add ``drop`` (the folder), ``kind`` (the file name) and ``table``."""
    name = F.col("file_name")
    kind = F.element_at(F.split(name, "/"), -1)
    return raw.select(
        "file_name", "line_no", "line",
        F.regexp_replace(name, r"/?[^/]*$", "").alias("drop"),
        kind.alias("kind"),
        F.regexp_replace(kind, r"\.csv$", "").alias("table"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header column names, byte-order mark removed."""
    header_line = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    names = F.transform(split_fields(header_line), unquote)
    return lines.where(F.col("line_no") == 1).select("file_name", names.alias("header"))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Data lines with their file's header attached and split into fields.

    Columns: drop, file_name, table, line_no, header, fields, field_count_ok,
    quoting_ok. Lines of a very large file (a hot key) meet their header by
    broadcast; other files take a shuffle join.
    """
    lines = with_file_parts(raw)
    headers = file_headers(lines)
    data = lines.where(F.col("line_no") > 1)
    joined = skew_safe_join(data, headers, "file_name", "inner")
    raw_fields = split_fields(F.col("line"))
    return (joined.withColumn("_raw", raw_fields)
            .select("drop", "file_name", "table", "line_no", "header",
                    F.transform("_raw", unquote).alias("fields"),
                    (F.size("_raw") == F.size("header")).alias("field_count_ok"),
                    (~broken_quoting(F.col("_raw"), F.col("line"))).alias("quoting_ok")))


def _text_of(column: str) -> Column:
    """The field bound to ``column`` by header name; NULL for missing-value tokens."""
    pos = F.array_position(F.col("header"), column)
    value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
    return F.when(value.isin(S.NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The typed value of a text value; NULL when absent or when it fails the type."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
        return F.when(text.rlike(INTEGER_TEXT), whole.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low.isin("true", "false"), low == F.lit("true"))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def bind_table(parsed: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table kind with ``ok`` and ``reason`` per line.

    Three narrow projections keep every expression small enough for
    whole-stage codegen: the text bound to each column by header name, its
    typed value, and the checks (a present text whose typed value is NULL
    failed its type). Columns: drop, file_name, line_no, the table's CSV
    columns in declared order, reason, ok.
    """
    columns = S.CSV_DROP_COLUMNS[table]
    texts = (parsed.where(F.col("table") == F.lit(table))
             .select("drop", "file_name", "line_no", "field_count_ok", "quoting_ok",
                     *[_text_of(c).alias(f"_text_{c}") for c in columns]))
    typed = texts.select(
        "*", *[_typed(F.col(f"_text_{c}"), S.field_type(table, c)).alias(c) for c in columns])
    problems = [F.when(F.col(f"_text_{c}").isNotNull() & F.col(c).isNull(),
                       F.lit(f"invalid value for {c}")) for c in columns]
    reason = F.coalesce(
        F.when(~F.col("field_count_ok"), F.lit("field count differs from header")),
        F.when(~F.col("quoting_ok"), F.lit("broken quoting")),
        *problems)
    return (typed.select("drop", "file_name", "line_no", *columns, reason.alias("reason"))
            .withColumn("ok", F.col("reason").isNull()))


def good_rows(bound: DataFrame, columns: list[str]) -> DataFrame:
    """The lines of ``bound`` without a reason, as typed rows of ``columns``.

    Rows are kept by a generator over a zero-or-one element array rather
    than a filter: a filter on the derived ``reason`` would be pushed below
    the projections and evaluate every typed check a second time.
    """
    row = F.struct(*[F.col(c) for c in columns], F.col("reason"))
    kept = F.filter(F.array(row), lambda r: r["reason"].isNull())
    return bound.select(F.inline(kept)).select(*columns)


def scan_table(raw: DataFrame, table: str) -> DataFrame:
    """Good lines of every ``<table>.csv`` file as typed rows (declared columns only)."""
    columns = S.CSV_DROP_COLUMNS[table]
    return good_rows(bind_table(parse_lines(raw), table), columns)


def quarantine(bound: DataFrame) -> DataFrame:
    """Bad lines with their reason (selected by a generator, as in ``good_rows``)."""
    row = F.struct("drop", "file_name", "line_no", "reason")
    kept = F.filter(F.array(row), lambda r: r["reason"].isNotNull())
    return bound.select(F.inline(kept))


def file_counts(raw: DataFrame, bound_tables: list[DataFrame]) -> DataFrame:
    """Per file: data lines, loaded lines and quarantined lines.

    Files of an unknown kind load nothing; all their lines are quarantined.
    """
    data = raw.where(F.col("line_no") > 1).groupBy("file_name") \
        .agg(F.count(F.lit(1)).alias("n_data_lines"))
    loaded = None
    for b in bound_tables:
        part = b.groupBy("file_name").agg(F.count_if("ok").alias("n_loaded"))
        loaded = part if loaded is None else loaded.unionByName(part)
    files = raw.select("file_name").distinct()
    out = files.join(data, "file_name", "left")
    if loaded is not None:
        out = out.join(loaded.groupBy("file_name").agg(F.sum("n_loaded").alias("n_loaded")),
                       "file_name", "left")
    else:
        out = out.withColumn("n_loaded", F.lit(0))
    n_data = F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("long")
    n_loaded = F.coalesce(F.col("n_loaded"), F.lit(0)).cast("long")
    return out.select("file_name", n_data.alias("n_data_lines"), n_loaded.alias("n_loaded"),
                      (n_data - n_loaded).alias("n_quarantined"))
