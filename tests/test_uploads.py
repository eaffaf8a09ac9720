"""Uploaded CSV parsing, auditing and appending, against a plain sequential reading of the rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import upload_rules as ref
from tillroll.plans import uploads_append
from tillroll.session import new_work_dir
from tillroll.sources import uploads
from tillroll.sources.tables import Warehouse


def _pandas(source_dir, name):
    return pd.read_parquet(os.path.join(source_dir, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_tokenizer_cases(spark):
    # Made-up records covering quoting, doubled quotes, newlines and malformed text.
    records = [
        'a,b,c',
        'a,,c',
        'a,b,',
        '"x, y","he said ""hi""",z',
        '"line one\nline two",2',
        '"  padded  ",NA,null',
        'bad"quote,1',
        '"unclosed,1',
        '""',
    ]
    df = spark.createDataFrame([(r,) for r in records], "line string")
    got = [
        row["v"]
        for row in df.select(
            F.transform(uploads.split_fields(F.col("line")), uploads.field_value).alias("v")
        ).collect()
    ]
    want = [ref.tokenize(r) for r in records]
    # Only an unquoted empty field is null; '""' is empty text.
    assert [g if g is None else list(g) for g in got] == [w if w is None else list(w) for w in want]


def test_audit_matches_sequential_rules(spark, source):
    lines = _pandas(source, "upload_lines")
    got = {r["file_id"]: r for r in uploads.file_audit(spark.read.parquet(f"{source}/upload_lines.parquet")).collect()}
    seen = {}
    for file_id, group in sorted(lines.groupby("file_id"), key=lambda kv: kv[0]):
        target, missing, unknown, bad_header, records = ref.examine_file(group)
        fingerprint = (group["file_name"].iloc[0], tuple(sorted(zip(group.line_no, group.line))))
        resent = fingerprint in seen
        seen.setdefault(fingerprint, file_id)
        row = got[file_id]
        assert row["target"] == target
        assert row["records"] == len(records)
        if target in ref.COLUMNS:
            assert list(row["missing_columns"]) == missing
            assert list(row["unknown_columns"]) == unknown
            # Records of a file with a bad header are still checked on their own.
            assert row["bad_records"] == sum(1 for r in records if r[3] is not None)
        assert row["resent"] == resent, file_id


def test_record_quarantine_matches_sequential_rules(spark, source):
    lines = _pandas(source, "upload_lines")
    got = {
        (r["file_id"], r["line_no"]): r["reason"]
        for r in uploads.record_quarantine(spark.read.parquet(f"{source}/upload_lines.parquet")).collect()
    }
    want = {}
    for file_id, group in lines.groupby("file_id"):
        _, _, _, _, records = ref.examine_file(group)
        for line_no, reason, _, _ in records:
            if reason is not None:
                want[(file_id, line_no)] = reason
    assert got == want


def test_scan_keeps_only_clean_order_files(spark, source):
    lines = _pandas(source, "upload_lines")
    scanned = uploads.scan_target(spark.read.parquet(f"{source}/upload_lines.parquet"), "orders")
    got = {(r["file_id"], r["line_no"]) for r in scanned.select("file_id", "line_no").collect()}
    want = set()
    for file_id, group in lines.groupby("file_id"):
        target, _, _, bad_header, records = ref.examine_file(group)
        if target != "orders" or bad_header:
            continue
        if any(r[1] in ("field_count", "bad_value") for r in records):
            continue
        want |= {(file_id, r[0]) for r in records}
    assert got == want
    assert scanned.columns[:2] == ["file_id", "line_no"]


def test_append_matches_sequential_rules(spark, source):
    tables = {name: _pandas(source, name) for name in ref.TABLE.values()}
    want = ref.sequential_append(_pandas(source, "upload_lines"), tables)
    warehouse = Warehouse(spark, new_work_dir(spark, "test-warehouse"))
    warehouse.refresh({name: spark.read.parquet(f"{source}/{name}.parquet") for name in ref.TABLE.values()
                       if name != "upload_lines"})
    outcomes = uploads_append.append_uploads(
        spark, spark.read.parquet(f"{source}/upload_lines.parquet"), warehouse, "uploads"
    )
    got = {r["file_id"]: (r["records"], r["outcome"]) for r in outcomes.collect()}
    assert got == want
    loaded_orders = sum(r for r, o in [v for k, v in got.items()] if o == "loaded")
    stored_total = sum(warehouse.read(t).count() for t in ref.TABLE.values() if t != "shop_products")
    exported_total = sum(len(tables[t]) for t in ref.TABLE.values() if t != "shop_products")
    assert stored_total == exported_total + loaded_orders


def test_tokenizer_agrees_with_plain_reading_on_random_records(spark):
    # Made-up records assembled at random from awkward pieces, including malformed quoting.
    import random

    rng = random.Random(7)
    pieces = ["a", "b c", "", " x ", '"q"', '"a,b"', '"he ""said"""', '"l1\nl2"', "NA", "null", "1e3", '"', "é東"]
    records = []
    for _ in range(2000):
        fields = [rng.choice(pieces) for _ in range(rng.randint(1, 6))]
        records.append(",".join(fields))
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, line string")
    got = {
        row["i"]: (list(row["v"]) if row["v"] is not None else None)
        for row in df.select("i", F.transform(uploads.split_fields(F.col("line")), uploads.field_value).alias("v"))
        .collect()
    }
    for i, record in enumerate(records):
        assert got[i] == ref.tokenize(record), record


def test_rounds_leave_out_keys_of_a_single_file(spark):
    rows = [(1, "orders", "order_id", "7"), (2, "orders", "order_id", "7"), (2, "orders", "order_id", "8"), (3, "users", "user_id", "7")]
    keys = spark.createDataFrame(rows, "file_id bigint, target string, kind string, value string")
    assert sorted(tuple(r) for r in uploads_append.contested_keys(keys).collect()) == rows[:2]
