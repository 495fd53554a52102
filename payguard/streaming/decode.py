"""Decoding raw topic messages into the transaction schema (batch or streaming).

Everything is a built-in expression, so the same function decodes a static table and a
streaming DataFrame, and no message is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.schema import INT_FIELDS, MONEY_COLUMNS, TEXT_FIELDS, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

CORRUPT = "_corrupt_record"
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS]
    + [T.StructField("txn_id", T.LongType(), True), T.StructField(CORRUPT, T.StringType(), True)]
)
STRICT = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT}
# An object or array inside the payload's object that holds no further one.
INNERMOST = r"(?<=[:,\[])\s*(\{[^{}]*\}|\[[^\[\]{}]*\])"
NESTING = 4
# Tokens that money fields may hold but that are no JSON numbers.
NOT_NUMBERS = r"(?<=[:,\[\s])[-+]?(NaN|INF|Infinity)\b"
# What a number field may not start with: a text, or an infinite number.
NO_NUMBER = r'("|[-+]?INF\b|[-+]?Infinity\b)'
NUMERIC_MEMBERS = INT_FIELDS + MONEY_COLUMNS + ["txn_id"]


def payload_text(value: str = "value") -> Column:
    """The payload as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def _member(name: str) -> str:
    # A top-level member key: a quote not escaped by a backslash, the name, then a colon.
    return rf'(?<!\\)"{name}"\s*:\s*'


def _not_number_valued(name: str, text: Column) -> Column:
    return text.rlike(_member(name) + NO_NUMBER)


def _non_string_valued(name: str, text: Column) -> Column:
    # Anything but a string or a JSON null: numbers, booleans, arrays, objects, NaN.
    return text.rlike(_member(name) + r'(?!null\b)[^"\s]')


def _top_level(text: Column) -> Column:
    """The payload with nested objects and arrays replaced by a number; deeper than ``NESTING``, its fields' types."""
    flat = text
    for _ in range(NESTING):
        flat = F.regexp_replace(flat, INNERMOST, "0")
    return F.when(flat.rlike(INNERMOST), F.coalesce(_field_types(text), flat)).otherwise(flat)


def _field_types(text: Column) -> Column:
    """The payload's own fields, each with a text, a number or null in place of its value; null if it can't be parsed."""
    parsed = F.try_parse_json(F.regexp_replace(text, NOT_NUMBERS, "0"))

    def member(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        value = F.when(kind == "STRING", F.lit('""')).when(kind == "VOID", F.lit("null")).when(kind.isNotNull(), F.lit("0"))
        return F.concat(F.lit(f'"{name}":'), value)

    return F.when(parsed.isNotNull(), F.concat_ws(",", *map(member, NUMERIC_MEMBERS + TEXT_FIELDS)))


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the eleven transaction fields, ``txn_id``, ``payload`` and ``corrupt_record``.

    A field takes the object's member when its JSON type fits (integers for counts and
    flags, numbers or NaN for money, strings for text) and is null otherwise.
    ``corrupt_record`` holds the text when it is not a single JSON object or a member
    has the wrong type; a JSON null is never wrong.
    """
    text = payload_text(value)
    d = df.withColumn("payload", text)
    d = d.withColumn("__j", F.from_json("payload", MESSAGE_SCHEMA, JSON_OPTIONS))
    # Read as the one element of an array and as the one member of an object, so that text after the
    # payload's object is noticed: a bracket that ends one of them early is wrong in the other.
    one = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", STRICT)
    member = F.from_json(F.concat(F.lit('{"m":'), "payload", F.lit("}")), f"m map<string,string>, {CORRUPT} string", JSON_OPTIONS)
    alone = (F.size(one) == 1) & F.get(one, 0).isNotNull() & member["m"].isNotNull() & member[CORRUPT].isNull()
    d = d.withColumn("__obj", F.coalesce(alone, F.lit(False)))
    p = F.col("payload")
    # Spark's reader accepts a quoted "NaN" for a double and any token for a string;
    # both are type errors here. The cheap combined test runs first, the per-field ones
    # only on messages where it fires.
    any_bad = p.rlike(_member("(" + "|".join(NUMERIC_MEMBERS) + ")") + NO_NUMBER) | p.rlike(
        _member("(" + "|".join(TEXT_FIELDS) + ")") + r'(?!null\b)[^"\s]'
    )
    d = d.withColumn("__top", F.when(any_bad, _top_level(p)))
    p = F.col("__top")
    still = p.rlike(_member("(" + "|".join(NUMERIC_MEMBERS) + ")") + NO_NUMBER) | p.rlike(
        _member("(" + "|".join(TEXT_FIELDS) + ")") + r'(?!null\b)[^"\s]'
    )
    d = d.withColumn("__any_bad", F.coalesce(still, F.lit(False)))
    fields = {}
    for c in NUMERIC_MEMBERS:
        fields[c] = F.when(F.col("__any_bad") & _not_number_valued(c, p), F.lit(None)).otherwise(F.col(f"__j.{c}"))
    for c in TEXT_FIELDS:
        fields[c] = F.when(F.col("__any_bad") & _non_string_valued(c, p), F.lit(None)).otherwise(F.col(f"__j.{c}"))
    d = d.withColumns({c: F.when(F.col("__obj"), fields[c]).cast(MESSAGE_SCHEMA[c].dataType) for c in TRANSACTION_COLUMNS + ["txn_id"]})
    p = F.col("payload")
    corrupt = F.when(p.isNotNull() & (F.col(f"__j.{CORRUPT}").isNotNull() | ~F.col("__obj") | F.col("__any_bad")), p)
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_payload"))
        .when(~F.col("__obj"), F.lit("not_object"))
        .when(F.col(f"__j.{CORRUPT}").isNotNull() | F.col("__any_bad"), F.lit("wrong_type"))
    )
    return d.withColumn("corrupt_record", corrupt).withColumn("reason", reason).drop("__j", "__obj", "__any_bad", "__top")
