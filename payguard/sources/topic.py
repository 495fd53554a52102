"""Publishing transactions as JSON messages to a topic (or a text folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.operators.ordering import number_rows
from payguard.schema import MONEY_COLUMNS, TRANSACTION_COLUMNS

MESSAGE_FIELDS = TRANSACTION_COLUMNS + ["txn_id"]


def encode_message(cols: list[str] = MESSAGE_FIELDS) -> Column:
    """One JSON object per row: nulls written as JSON null, NaN and infinities as bare tokens.

    ``to_json`` quotes non-finite doubles; only the money members can hold them, so the
    quotes are removed from exactly those members.
    """
    raw = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    money = "|".join(c for c in MONEY_COLUMNS if c in cols)
    return F.regexp_replace(raw, f'"({money})":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def publish_order(df: DataFrame, step: str = "step", key: str = "txn_id") -> DataFrame:
    """Number rows from 1 by step ascending (nulls first), then key, without one hour per task."""
    return number_rows(df, [F.col(step).asc_nulls_first(), F.col(key)], "publish_order")


def write_messages(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None, topic: str | None = None) -> None:
    """Send ``value`` (and ``key`` if present) to a broker topic when configured, else to a text folder.

    There is no pacing: the backfill is one bulk write.
    """
    if kafka_options:
        w = messages.select(*(c for c in ["key", "value"] if c in messages.columns)).write.format("kafka").options(**kafka_options)
        if topic:
            w = w.option("topic", topic)
        w.save()
    else:
        messages.orderBy("publish_order").select("value").write.mode("overwrite").text(path)
