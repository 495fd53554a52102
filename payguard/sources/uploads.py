"""Parsing uploaded CSV export lines into typed transactions.

Uploads arrive as text lines (file name, line number, raw text). Parsing is a chain of
built-in string expressions (no Python UDF), so it runs inside code generation and
scales with the number of lines. Two policies share the same tokenizer:

* lenient (``cast_lines``): keep every 11-field line, nulling values that do not cast;
* strict (``parse_lines``): accept a line only when every non-empty field parses, and
  route the rest to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.schema import INT_FIELDS, MONEY_COLUMNS, TRANSACTION_COLUMNS
from payguard.session import checkpointed

HEADER = ",".join(TRANSACTION_COLUMNS)
BYTE_ORDER_MARK = "﻿"
# A field with the comma before it: wholly in double quotes, or up to the next comma. One forward
# scan, so long lines of quotes or commas cost no more than other text.
FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", ""), "\r\\z", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1 of a file, not blank, not a repeated header."""
    c = lines.withColumn("__text", clean_line(F.col("line")))
    return c.where((F.col("line_no") != 1) & (F.trim(F.col("__text")) != "") & (F.col("__text") != HEADER))


def split_fields(text: Column) -> Column:
    """Fields of a CSV line; a field wholly in double quotes loses them ("" becomes ")."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))

    def unquote(f):
        inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        return F.when(f.rlike(r'^"(.*)"$'), inner).otherwise(f)

    return F.transform(parts, unquote)


def _field(i: int) -> Column:
    v = F.get(F.col("__fields"), i)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def _is_number(v: Column, allow_nan: bool) -> Column:
    ok = v.rlike(DECIMAL_NUMBER)
    return (ok | (v == "NaN")) if allow_nan else ok


def _as_double(v: Column) -> Column:
    return F.when(v == "NaN", F.lit(float("nan"))).otherwise(v.try_cast("double"))


def _tokenized(lines: DataFrame) -> DataFrame:
    d = data_lines(lines)
    d = d.withColumn("__fields", split_fields(F.col("__text")))
    return d.withColumn("__n", F.size("__fields")).withColumns({c: _field(i) for i, c in enumerate(TRANSACTION_COLUMNS)})


def _strict_int(v: Column) -> Column:
    d = _as_double(v)
    whole = _is_number(v, False) & (d == F.floor(d)) & (d >= INT_MIN) & (d <= INT_MAX)
    return F.when(whole, d.cast("int"))


def _lenient_int(v: Column) -> Column:
    d = _as_double(v)
    ok = _is_number(v, False) & (d >= INT_MIN) & (d <= INT_MAX) & ~F.isnan(d)
    # Truncate toward zero: '12.7' gives 12, '-3.9' gives -3.
    return F.when(ok, F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("int"))


def _money(v: Column) -> Column:
    return F.when(_is_number(v, True), _as_double(v))


def cast_lines(lines: DataFrame) -> DataFrame:
    """Lenient typing of every 11-field data line."""
    t = _tokenized(lines).where(F.col("__n") == len(TRANSACTION_COLUMNS))
    typed = {c: _lenient_int(F.col(c)) for c in INT_FIELDS}
    typed.update({c: _money(F.col(c)) for c in MONEY_COLUMNS})
    return t.withColumns(typed).select("file_name", "line_no", *TRANSACTION_COLUMNS)


def _parse_checks(t: DataFrame) -> DataFrame:
    bad = {}
    for c in TRANSACTION_COLUMNS:
        v = F.col(c)
        if c in INT_FIELDS:
            bad[c] = v.isNotNull() & _strict_int(v).isNull()
        elif c in MONEY_COLUMNS:
            bad[c] = v.isNotNull() & ~_is_number(v, True)
        else:
            bad[c] = F.lit(False)
    first_bad = None
    for c in reversed(TRANSACTION_COLUMNS):
        first_bad = F.when(bad[c], F.lit(c)).otherwise(first_bad if first_bad is not None else F.lit(None).cast("string"))
    return t.withColumn("__bad", first_bad)


def parse_lines(lines: DataFrame, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) under the strict import rules.

    accepted: file_name, line_no and the eleven typed fields.
    rejected: file_name, line_no, reason ('field_count' or 'bad_value'), bad_column, line.
    With ``checkpoint`` the tokenized lines are written once to the shared checkpoint
    folder, so writing both outputs tokenizes each line only once.
    """
    t = _parse_checks(_tokenized(lines))
    if checkpoint:
        t = checkpointed(t)
    n_ok = F.col("__n") == len(TRANSACTION_COLUMNS)
    accepted = t.where(n_ok & F.col("__bad").isNull())
    typed = {c: _strict_int(F.col(c)) for c in INT_FIELDS}
    typed.update({c: _money(F.col(c)) for c in MONEY_COLUMNS})
    accepted = accepted.withColumns(typed).select("file_name", "line_no", *TRANSACTION_COLUMNS)
    rejected = t.where(~n_ok | F.col("__bad").isNotNull()).select(
        "file_name",
        "line_no",
        F.when(~n_ok, F.lit("field_count")).otherwise(F.lit("bad_value")).alias("reason"),
        F.when(n_ok, F.col("__bad")).alias("bad_column"),
        "line",
    )
    return accepted, rejected


def assign_transaction_ids(accepted: DataFrame) -> DataFrame:
    """A stable id per stored row: the file's rank among uploaded files, then its line number.

    Only the distinct file names are ranked (one row per file), so the numbering never
    funnels rows through one task; re-running the import gives the same ids.
    """
    files = accepted.select("file_name").distinct()
    ranked = files.withColumn("__file_rank", F.row_number().over(Window.orderBy("file_name")).cast("long"))
    j = accepted.join(ranked, "file_name")
    return j.withColumn("txn_id", F.shiftleft(F.col("__file_rank"), 32) + F.col("line_no").cast("long")).drop("__file_rank")
