"""The model's feature table, shared by training, batch, stream and ad-hoc scoring."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.columns import (
    amount_balance_ratio,
    dest_balance_error,
    is_missing,
    origin_balance_error,
    type_index,
    zero_if_missing,
)
from payguard.schema import FEATURE_COLUMNS


def derive_features(df: DataFrame) -> DataFrame:
    """Add ``typeIndex`` and the three balance-consistency features from raw values.

    Null operands give null, NaN gives NaN, a zero ratio denominator gives null.
    """
    return df.withColumns(
        {
            "typeIndex": type_index("type"),
            "errorBalanceOrig": origin_balance_error(),
            "errorBalanceDest": dest_balance_error(),
            "amountToBalanceRatio": amount_balance_ratio(),
        }
    )


def feature_table(df: DataFrame, key: str | None = "txn_id", label: str = "isFraud") -> DataFrame:
    """Eleven features in model order plus ``label``; account names and type are dropped."""
    derived = derive_features(df)
    cols = ([key] if key else []) + FEATURE_COLUMNS
    out = derived.select(*cols, F.col(label).alias("label") if label in df.columns else F.lit(None).cast("int").alias("label"))
    return out


def fill_features(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace null or NaN features by zero. Must run after derivation, never before."""
    return df.withColumns({c: zero_if_missing(c).cast(df.schema[c].dataType) for c in columns})


def drop_invalid_features(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Drop rows with any null or NaN feature (what the assembler's ``skip`` mode does)."""
    cond = None
    for c in columns:
        m = is_missing(c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


def assembler(handle_invalid: str = "skip", output_col: str = "features") -> VectorAssembler:
    """The feature assembler: ``skip`` drops invalid rows (training), ``keep`` keeps them (stream)."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output_col, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, handle_invalid: str = "skip", output_col: str = "features") -> DataFrame:
    """Pack the eleven features into one vector column."""
    if handle_invalid == "skip":
        # Dropping with a pushed-down filter first keeps the assembler on clean rows only.
        df = drop_invalid_features(df)
    return assembler(handle_invalid, output_col).transform(df)
