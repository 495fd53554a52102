"""Round trips through the file sinks, CSV parsing rules and access-path pruning."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payguard.plans import ingest, transactions
from payguard.sources import files, uploads
from payguard.sources.tables import stream_table
from payguard.sources.topic import publish_order
from payguard.streaming.decode import decode
from tests.conftest import sf_dir


def _fresh():
    return tempfile.mkdtemp(prefix="payguard-io-")


def test_split_folders_round_trip(spark):
    d = sf_dir("sf0.01")
    ft = ingest.split_feature_table(spark, d)
    base = os.path.join(_fresh(), "splits")
    files.write_splits(ft, base)
    back = files.read_splits(spark, base)
    cols = ft.columns

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)
    assert sorted(map(key, ft.select(*cols).collect())) == sorted(map(key, back.select(*cols).collect()))
    for name in files.SPLIT_NAMES:
        with open(os.path.join(base, f"split={name}", sorted(f for f in os.listdir(os.path.join(base, f"split={name}")) if f.startswith("part-"))[0])) as fh:
            assert fh.readline().startswith("txn_id,")


def test_missing_split_is_an_error(spark):
    base = _fresh()
    os.makedirs(os.path.join(base, "split=train"))
    with open(os.path.join(base, "split=train", "notes.txt"), "w") as fh:
        fh.write("not data")
    with pytest.raises(files.MissingSplitError, match="split=train"):
        files.read_splits(spark, base)


def test_layout_round_trip_and_pruning(spark):
    d = sf_dir("odd")
    path = os.path.join(_fresh(), "layout")
    src = spark.read.parquet(os.path.join(d, "transfers.parquet"))
    src = src.union(src.limit(1).withColumn("type", F.lit("")).select(*src.columns))
    files.write_layout(src, path)
    back = files.read_layout(spark, path)
    def key(r):
        return tuple((repr(v) if not (isinstance(v, float) and math.isnan(v)) else "nan") for v in r)
    assert sorted(map(key, src.collect())) == sorted(map(key, back.collect()))
    for condition, folders in ((F.col("isFraud") == 1, "fraud=1"), (F.col("type") == "TRANSFER", "kind=is%20TRANSFER"), (F.col("type") == "", "kind=is%20")):
        found = back.where(condition)
        files_read = _scanned_files(found)
        assert files_read and all(folders in f.split("/") for f in files_read), condition


def _scanned_files(df):
    """Files that the scan of a query lists after pruning folders."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    found = scan.selectedPartitions().toPartitionArray()
    return [f.filePath().toString() for f in found]


def test_narrow_ranges_of_step_or_amount_skip_files(spark):
    path = os.path.join(_fresh(), "layout")
    files.write_layout(spark.read.parquet(os.path.join(sf_dir("sf0.1"), "transfers.parquet")), path, files=64)
    ranges = {"step": [], "amount": []}
    for folder, _, names in os.walk(os.path.join(path, "fraud=0", "kind=is PAYMENT")):
        for name in names:
            if name.endswith(".parquet"):
                groups = pq.ParquetFile(os.path.join(folder, name)).metadata
                for i in range(groups.num_row_groups):
                    columns = [groups.row_group(i).column(c) for c in range(groups.num_columns)]
                    for c in columns:
                        if c.path_in_schema in ranges and c.statistics.has_min_max:
                            ranges[c.path_in_schema].append((c.statistics.min, c.statistics.max))
    for column, (low, high) in {"step": (300, 310), "amount": (5000.0, 5100.0)}.items():
        met = [a <= high and b >= low for a, b in ranges[column]]
        assert len(met) >= 10 and 0 < sum(met) <= len(met) / 2, (column, sum(met), len(met))


UPLOAD = [
    # Made-up export lines for the test, covering the dirty cases an upload can hold.
    ("a.csv", 1, "﻿" + uploads.HEADER),
    ("a.csv", 2, "1,CASH_OUT,10.5,C1,10.5,0.0,C2,0.0,10.5,1,0\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, uploads.HEADER),
    ("a.csv", 5, '2,"TRANSFER",1.5e3,"C,3",NaN,0.0,C4,,,0,0'),
    ("a.csv", 6, "3.0,PAYMENT,7,C5,7,0,M6,0,0,0,0"),
    ("a.csv", 7, "3.7,PAYMENT,7,C5,7,0,M6,0,0,0,0"),
    ("a.csv", 8, '4,PAYMENT,"1,234.50",C5,7,0,M6,0,0,0,0'),
    ("a.csv", 9, "# junk line"),
    ("a.csv", 10, "5,DEBIT,1,C7,1,0,C8,0,1,0,0,extra"),
    ("a.csv", 11, "99999999999,DEBIT,1,C7,1,0,C8,0,1,0,0"),
]


def test_upload_parsing_rules(spark):
    lines = spark.createDataFrame(UPLOAD, "file_name string, line_no int, line string")
    acc, rej = uploads.parse_lines(lines)
    a = {r.line_no: r for r in acc.collect()}
    r = {x.line_no: x for x in rej.collect()}
    assert sorted(a) == [2, 5, 6] and sorted(r) == [7, 8, 9, 10, 11]
    assert a[5].type == "TRANSFER" and a[5].nameOrig == "C,3" and a[5].amount == 1500.0 and math.isnan(a[5].oldbalanceOrg)
    assert a[5].oldbalanceDest is None and a[6].step == 3
    assert (r[7].reason, r[7].bad_column) == ("bad_value", "step")
    assert (r[8].reason, r[8].bad_column) == ("bad_value", "amount")
    assert r[9].reason == "field_count" and r[9].bad_column is None and r[10].reason == "field_count"
    lenient = {x.line_no: x for x in uploads.cast_lines(lines).collect()}
    assert lenient[7].step == 3 and lenient[8].amount is None and lenient[11].step is None


def test_ingest_assigns_stable_ids(spark):
    lines = spark.createDataFrame(UPLOAD, "file_name string, line_no int, line string")
    base = _fresh()
    a = ingest.ingest_uploads(spark, lines, os.path.join(base, "t1"), os.path.join(base, "q1"))
    b = ingest.ingest_uploads(spark, lines.repartition(5), os.path.join(base, "t2"), os.path.join(base, "q2"))
    ids = {(r.line_no, r.txn_id) for r in a.collect()}
    assert ids == {(r.line_no, r.txn_id) for r in b.collect()} and len({i for _, i in ids}) == 3
    assert spark.read.parquet(os.path.join(base, "q1")).count() == 5


def test_publish_then_decode_round_trip(spark):
    d = sf_dir("odd")
    msgs = ingest.publish_transactions(spark, d)
    decoded = decode(msgs.withColumn("value", F.col("value").cast("binary")))
    t = transactions.transactions(spark, d, ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                                             "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"])
    cols = [c for c in t.columns]
    got = decoded.select(*[F.col(c) for c in cols])
    assert decoded.where(F.col("corrupt_record").isNotNull()).count() == 0

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)
    assert sorted(map(key, got.collect())) == sorted(map(key, t.select(*cols).collect()))


DECODE_CASES = [
    # Made-up payloads for the test: junk, empty, wrong member types and a NaN amount.
    ("oops", None, None, True, "not_object"),
    ("{}", None, None, False, None),
    ('{"step":1.0,"amount":5}', None, 5.0, True, "wrong_type"),
    ('{"step":"3","amount":"5"}', None, None, True, "wrong_type"),
    ('{"step":2,"amount":NaN,"z":1}', 2, float("nan"), False, None),
    ('{"step":4,"amount":"NaN"}', 4, None, True, "wrong_type"),
    ("[1,2,3]", None, None, True, "not_object"),
    ('{"step":1,"amount":2', None, None, True, "not_object"),
]


def test_decode_rules(spark):
    rows = [(i, p.encode()) for i, (p, *_rest) in enumerate(DECODE_CASES)] + [(len(DECODE_CASES), None)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r for r in decode(df).collect()}
    for i, (_, step, amount, corrupt, reason) in enumerate(DECODE_CASES):
        r = got[i]
        assert r.step == step, (i, r)
        assert (r.amount is None and amount is None) or (math.isnan(amount) and math.isnan(r.amount)) or r.amount == amount
        assert (r.corrupt_record is not None) == corrupt and r.reason == reason
    nul = got[len(DECODE_CASES)]
    assert nul.corrupt_record is None and nul.reason == "null_payload"
    bad = spark.createDataFrame([(0, bytearray(b'{"type":"a\xffb"}'))], "offset long, value binary")
    assert decode(bad).first().type == "a�b"


def test_long_junk_lines_are_rejected_quickly(spark):
    # Made-up junk: nothing but quotes, and nothing but commas.
    rows = [("a.csv", 2, '"' * 20_000), ("a.csv", 3, "," * 20_000), ("a.csv", 4, "1,DEBIT,1,C7,1,0,C8,0,1,0,0\r\r")]
    accepted, rejected = uploads.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert accepted.count() == 0
    assert [r.reason for r in rejected.orderBy("line_no").collect()] == ["field_count", "field_count", "bad_value"]


# Made-up payloads: (text, corrupt?, step).
PAYLOADS = [
    ('{"step":1} junk', True, None),
    ('{"step":1}{"step":2}', True, None),
    ("{'step':1}", True, None),
    ("[1]", True, None),
    ("5", True, None),
    ('{"step":5,"memo":{"step":"x","list":[{"type":1}]}}', False, 5),
    ('{"step":"5"}', True, None),
    ('{"type":7,"step":6}', True, 6),
    ("{}", False, None),
    # The last line of an array that was split by lines, and objects with brackets after them.
    ('{"step":1,"amount":2.5}]', True, None),
    ('{"step":1}] junk', True, None),
    ('{"step":1}} {"a":1', True, None),
    ('{"step":1}, {"step":2}', True, None),
    ('{"step":1,"amount":Infinity}', True, 1),
    ('{"step":1,"amount":-INF}', True, 1),
    ('{"step":1,"amount":NaN,"memo":"Infinity"}', False, 1),
]


def test_only_single_objects_and_their_own_members_count(spark):
    rows = [(i, p.encode()) for i, (p, _, _) in enumerate(PAYLOADS)]
    got = decode(spark.createDataFrame(rows, "offset int, value binary")).orderBy("offset").collect()
    assert [(r.corrupt_record is not None, r.step) for r in got] == [(bad, step) for _, bad, step in PAYLOADS]


def test_streams_read_tables_stored_as_folders(spark):
    source = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "txn_messages.parquet"))
    folder, out = _fresh(), _fresh()
    source.repartition(3).write.parquet(os.path.join(folder, "txn_messages.parquet"))

    def run():
        stream = stream_table(spark, folder, "txn_messages").writeStream.format("parquet").trigger(availableNow=True)
        stream.option("checkpointLocation", os.path.join(out, "log")).start(os.path.join(out, "rows")).awaitTermination()
        return spark.read.parquet(os.path.join(out, "rows")).count()

    assert run() == source.count()
    source.limit(5).coalesce(1).write.mode("append").parquet(os.path.join(folder, "txn_messages.parquet"))
    assert run() == source.count() + 5


def test_one_busy_hour_is_numbered_by_several_tasks(spark):
    rows = spark.range(2000).select(F.lit(7).alias("step"), "id").withColumnRenamed("id", "txn_id")
    got = publish_order(rows, "step", "txn_id")
    assert {r.txn_id + 1: r.publish_order for r in got.collect()} == {i: i for i in range(1, 2001)}
    assert got.select(F.spark_partition_id()).distinct().count() > 1


def test_decode_ignores_members_at_any_depth(spark):
    # Messages made up for the test.
    deep = '{"a":' * 9 + '{"step":"text","type":5}' + "}" * 9
    rows = [(0, f'{{"step":3,"type":"CASH_OUT","amount":NaN,"more":{deep}}}'), (1, f'{{"step":3,"type":7,"more":{deep}}}')]
    good, bad = decode(spark.createDataFrame(rows, "offset int, value string")).orderBy("offset").collect()
    assert (good.step, good.type, good.corrupt_record) == (3, "CASH_OUT", None)
    assert (bad.step, bad.type, bad.reason) == (3, None, "wrong_type")
