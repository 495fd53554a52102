"""Fixed schemas and column orders shared by every path (batch, stream, ad-hoc)."""

from pyspark.sql import types as T

# Transaction fields in the order a CSV export or a JSON message carries them.
TRANSACTION_FIELDS = [
    ("step", T.IntegerType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.IntegerType()),
    ("isFlaggedFraud", T.IntegerType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# The stored transaction table: a ledger id, the eleven fields and the load time.
TRANSFERS_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType(), True)]
    + list(TRANSACTION_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)
TRANSFERS_COLUMNS = TRANSFERS_SCHEMA.fieldNames()

MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
INT_FIELDS = ["step", "isFraud", "isFlaggedFraud"]
TEXT_FIELDS = ["type", "nameOrig", "nameDest"]

# What features and label are derived from; account names and load times are not read for them.
MODEL_INPUT_COLUMNS = ["step", "type", *MONEY_COLUMNS, "isFraud", "isFlaggedFraud"]

# The model's feature order. A saved model depends on it: the model
# expects its vector slots in exactly this order.
FEATURE_COLUMNS = [
    "step",
    "typeIndex",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFlaggedFraud",
    "errorBalanceOrig",
    "errorBalanceDest",
    "amountToBalanceRatio",
]

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("step", T.IntegerType(), True),
        T.StructField("typeIndex", T.DoubleType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("oldbalanceOrg", T.DoubleType(), True),
        T.StructField("newbalanceOrig", T.DoubleType(), True),
        T.StructField("oldbalanceDest", T.DoubleType(), True),
        T.StructField("newbalanceDest", T.DoubleType(), True),
        T.StructField("isFlaggedFraud", T.IntegerType(), True),
        T.StructField("errorBalanceOrig", T.DoubleType(), True),
        T.StructField("errorBalanceDest", T.DoubleType(), True),
        T.StructField("amountToBalanceRatio", T.DoubleType(), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("step", T.IntegerType(), True),
        T.StructField("typeIndex", T.DoubleType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("oldbalanceOrg", T.DoubleType(), True),
        T.StructField("newbalanceOrig", T.DoubleType(), True),
        T.StructField("oldbalanceDest", T.DoubleType(), True),
        T.StructField("newbalanceDest", T.DoubleType(), True),
        T.StructField("actual_isFraud", T.IntegerType(), True),
        T.StructField("predicted_isFraud", T.DoubleType(), True),
        T.StructField("probability", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Message-broker record layout (the same columns a Kafka source produces).
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("analyst", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("oldbalanceOrg", T.DoubleType(), True),
        T.StructField("newbalanceOrig", T.DoubleType(), True),
        T.StructField("oldbalanceDest", T.DoubleType(), True),
        T.StructField("newbalanceDest", T.DoubleType(), True),
        T.StructField("isFlaggedFraud", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS = {
    "transfers": TRANSFERS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "txn_messages": MESSAGES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}
