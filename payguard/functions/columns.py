"""Feature and helper expressions.

Every function returns a ``Column`` built from built-in Spark expressions, so it
stays inside whole-stage code generation and works the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed transaction-type codes used by the models. The match is exact and
# case-sensitive; anything else (including null) gets OTHER_TYPE_CODE.
TYPE_CODES = {"CASH_OUT": 0.0, "PAYMENT": 1.0, "CASH_IN": 2.0, "TRANSFER": 3.0, "DEBIT": 4.0}
OTHER_TYPE_CODE = 5.0

# Offset added to the sender's opening balance so an empty account does not divide by zero.
RATIO_EPSILON = 1e-6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_index(type_col="type") -> Column:
    """Fixed numeric code of a transaction type (never fitted on data)."""
    t = _col(type_col)
    expr = None
    for name, code in TYPE_CODES.items():
        expr = (F.when(t == name, F.lit(code))) if expr is None else expr.when(t == name, F.lit(code))
    return expr.otherwise(F.lit(OTHER_TYPE_CODE))


def origin_balance_error(amount="amount", old="oldbalanceOrg", new="newbalanceOrig") -> Column:
    """errorBalanceOrig = newbalanceOrig + amount - oldbalanceOrg (direction ignored)."""
    return _col(new) + _col(amount) - _col(old)


def dest_balance_error(amount="amount", old="oldbalanceDest", new="newbalanceDest") -> Column:
    """errorBalanceDest = oldbalanceDest + amount - newbalanceDest."""
    return _col(old) + _col(amount) - _col(new)


def amount_balance_ratio(amount="amount", old="oldbalanceOrg") -> Column:
    """amount / (oldbalanceOrg + 1e-6); null when the denominator is exactly zero."""
    return F.try_divide(_col(amount), _col(old) + F.lit(RATIO_EPSILON))


def sender_gap(amount="amount", old="oldbalanceOrg", new="newbalanceOrig") -> Column:
    """What the sender balances fail to explain: old - amount - new (opposite sign to the origin error)."""
    return _col(old) - _col(amount) - _col(new)


def recipient_gap(amount="amount", old="oldbalanceDest", new="newbalanceDest") -> Column:
    """What the recipient balances fail to explain: old + amount - new."""
    return _col(old) + _col(amount) - _col(new)


def fraud_probability(probability="probability") -> Column:
    """p(fraud) from a ``[p(normal), p(fraud)]`` array or an MLlib probability vector.

    Null when the value is null or has fewer than two elements.
    """
    p = _col(probability)
    return F.try_element_at(p, F.lit(2))


def is_missing(c) -> Column:
    """True when a value is null or NaN (NaN only exists for floating types)."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def zero_if_missing(c) -> Column:
    """Replace null or NaN by zero, keeping the column's type."""
    x = _col(c)
    return F.when(is_missing(x), F.lit(0)).otherwise(x)


def unit_hash(key, salt: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) that depends only on ``key`` and ``salt``.

    Different salts give independent draws, so the cap, the split, the samples and the
    cross-validation folds never select the same rows by construction.
    """
    h = F.xxhash64(F.lit(salt), _col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def plain_number_text(c) -> Column:
    """Decimal text of a number without exponent notation (``10000000.0``, ``1504.73``)."""
    x = _col(c)
    dec = x.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), r"\.$", ".0")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(F.abs(x) >= 1e15, F.format_string("%.1f", x))
        .otherwise(trimmed)
    )
