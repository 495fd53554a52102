"""Column expressions: pure, JVM-side building blocks with no actions."""

from payguard.functions.columns import (
    amount_balance_ratio,
    dest_balance_error,
    fraud_probability,
    is_missing,
    origin_balance_error,
    recipient_gap,
    sender_gap,
    type_index,
    unit_hash,
    zero_if_missing,
)
