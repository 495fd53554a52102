"""What accounts do over time: money that is passed on, and how fast an account sends and receives.

Busy accounts are the rule here (one merchant can receive a tenth of all transactions), so nothing
is grouped or windowed by account alone over single transactions. Pairs are found within time blocks, and
rolling figures come from one row per account and hour.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.columns import zero_if_missing
from payguard.operators.graph import connected_components
from payguard.session import checkpointed

WINDOW_STEPS = 24


def account_name(c: Column | str) -> Column:
    """An account without outer spaces and with a to z in upper case, as ledgers spell one account both ways."""
    return F.translate(F.trim(F.col(c) if isinstance(c, str) else c), string.ascii_lowercase, string.ascii_uppercase)


def money_trails(transactions: DataFrame, window: int = WINDOW_STEPS) -> DataFrame:
    """Each transfer with each later cash-out from its recipient's account, at most ``window`` steps on.

    An interval join: steps are cut into blocks of ``window + 1``, so a cash-out lies in its transfer's
    block or the next. Joining on account and block compares only rows that are close in time, spreads a
    busy account over its blocks, and leaves a busy block to adaptive execution, which splits it.
    """
    block = F.floor(F.col("step") / (window + 1))
    known = transactions.where(F.col("step").isNotNull())
    sent = known.where(F.col("type") == "TRANSFER").select(
        F.col("txn_id").alias("transfer_id"), account_name("nameDest").alias("account"), account_name("nameOrig").alias("sender"),
        F.col("step").alias("transfer_step"), F.col("amount").alias("transfer_amount"), F.col("isFraud").alias("transfer_isFraud"),
        F.explode(F.array(block, block + 1)).alias("block"),
    )
    cashed = known.where(F.col("type") == "CASH_OUT").select(
        F.col("txn_id").alias("cash_out_id"), account_name("nameOrig").alias("account"), account_name("nameDest").alias("cashed_to"),
        F.col("step").alias("cash_out_step"), F.col("amount").alias("cash_out_amount"), F.col("isFraud").alias("cash_out_isFraud"),
        block.alias("block"),
    )
    later = F.struct("cash_out_step", "cash_out_id") > F.struct("transfer_step", "transfer_id")
    pairs = sent.join(cashed, ["account", "block"]).where(later & (F.col("cash_out_step") <= F.col("transfer_step") + window))
    return pairs.select(
        "transfer_id", "cash_out_id", "account", "sender", "cashed_to", "transfer_step", "cash_out_step",
        "transfer_amount", "cash_out_amount", "transfer_isFraud", "cash_out_isFraud",
    )


def _history(t: DataFrame, account: str, prefix: str, window: int, partner: str | None = None) -> DataFrame:
    """Add an account's earlier transactions in the window: their count and amount, and those of distinct partners.

    Earlier steps come from totals per account and step, the row's own step from a running sum in it.
    Of a partner's transactions in the window, all but the first repeat one that is in it too. Such a
    repeat counts from its own transaction until the one before it leaves the window; the distinct
    partners are the transactions without these repeats.
    """
    figures = ["n", "money"]
    t = t.withColumns({"n": F.lit(1).cast("long"), "money": zero_if_missing("amount").cast("double")})
    hours = t.select(account, "step", *figures)
    if partner:
        figures.append("repeats")
        before = F.lag("step").over(Window.partitionBy(account, partner).orderBy("step", "txn_id"))
        t = t.withColumn("before", before).withColumn("repeats", (F.coalesce(F.col("step") - F.col("before"), F.lit(window + 1)) <= window).cast("long"))
        none = [F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("money")]
        over = t.where("repeats = 1").select(account, (F.col("before") + window).alias("step"), *none, F.lit(-1).cast("long").alias("repeats"))
        hours = t.select(account, "step", *figures).union(over)
    hours = hours.groupBy(account, "step").agg(*[F.sum(c).alias(c) for c in figures])
    by_step = Window.partitionBy(account).orderBy("step")
    frames = {"n": by_step.rangeBetween(-window, -1), "money": by_step.rangeBetween(-window, -1), "repeats": by_step.rowsBetween(Window.unboundedPreceding, -1)}
    earlier = hours.select(F.col(account).alias("who"), F.col("step").alias("at"), *[F.sum(c).over(frames[c]).alias(f"earlier_{c}") for c in figures])
    same_step = Window.partitionBy(account, "step").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumns({f"same_{c}": F.sum(c).over(same_step) for c in figures})
    t = t.join(earlier, (t[account] == earlier.who) & (t.step == earlier.at), "left")

    def total(c: str) -> Column:
        return F.coalesce(f"earlier_{c}", F.lit(0)) + F.coalesce(f"same_{c}", F.lit(0))

    added = {f"{prefix}_count": total("n"), f"{prefix}_amount": total("money")}
    if partner:
        added[f"{prefix}_senders"] = total("n") - total("repeats")
    scratch = ["who", "at", "before", *figures, *[f"{w}_{c}" for w in ("same", "earlier") for c in figures]]
    return t.withColumns(added).drop(*scratch)


def account_speed(transactions: DataFrame, window: int = WINDOW_STEPS) -> DataFrame:
    """What each transaction's sender has just sent and its recipient has just received.

    Covers earlier transactions (lower step, or same step and lower id) at most ``window`` steps older. Null and
    NaN amounts add nothing. A transaction without a step has null figures and is in no window.
    """
    named = transactions.select("txn_id", "step", "amount", account_name("nameOrig").alias("sender"), account_name("nameDest").alias("recipient"))
    placed = _history(named.where("step is not null"), "sender", "sent", window)
    placed = _history(placed, "recipient", "received", window, "sender")
    return placed.unionByName(named.where("step is null"), allowMissingColumns=True).select(
        "txn_id", "step", "sent_count", "sent_amount", "received_count", "received_amount", "received_senders"
    )


def fraud_rings(frauds: DataFrame) -> DataFrame:
    """Accounts that fraudulent transactions link, however long the chain: one row per account, named by its ring's lowest.

    Every account has its own frauds sent and received, and its ring's accounts, frauds and money. Null and
    NaN amounts add nothing.
    """
    named = frauds.select(account_name("nameOrig").alias("a"), account_name("nameDest").alias("b"), zero_if_missing("amount").cast("double").alias("amount"))
    # An account's frauds are summed up before they meet its ring, so a busy one is a single row.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = named.select(F.col("a").alias("account"), one.alias("sent"), none.alias("received"), "amount").union(
        named.select(F.col("b").alias("account"), none.alias("sent"), one.alias("received"), F.lit(0.0).alias("amount"))
    )
    own = sides.groupBy("account").agg(F.sum("sent").alias("frauds_sent"), F.sum("received").alias("frauds_received"), F.sum("amount").alias("amount"))
    placed = own.join(connected_components(named), F.col("account") == F.col("node"), "left").withColumn("ring", F.coalesce("component", "account"))
    placed = checkpointed(placed.select("account", "ring", "frauds_sent", "frauds_received", "amount"))
    rings = placed.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_accounts"), F.sum("frauds_sent").alias("ring_frauds"), F.sum("amount").alias("ring_amount"))
    return placed.join(rings, "ring").select("account", "ring", "frauds_sent", "frauds_received", "ring_accounts", "ring_frauds", "ring_amount")
