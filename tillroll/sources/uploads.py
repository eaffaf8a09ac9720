"""Uploaded CSV files, one row per CSV record, parsed with Spark expressions.

An upload arrives as rows of (file_id, file_name, received_at, line_no,
line): line 1 is the header and every other non-empty line is one CSV record
(a quoted field may hold a newline, so a record can span physical lines).
The target table is the file name's prefix before ``_<yyyymmdd>_``.

Parsing stays on the JVM: a regular expression with possessive quantifiers
checks the record's CSV grammar and splits it into fields, and columns bind
to the header by name with ``array_position``. Records join their file's
header on file_id; the header table has one row per file, so Spark broadcasts
it when its measured size is small and otherwise shuffles both sides, with
adaptive skew handling for a file holding a large share of the records.

Value rules: only an empty unquoted field is null ('NA' and 'null' are text);
integers are optional sign and digits; money has exactly two decimals; dates
are ``yyyy-MM-dd``; times are ``yyyy-MM-dd HH:mm:ss`` with up to six
fraction digits. A value that matches the shape but names no real date or
time (2025-02-30) is unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

# Upload target prefix -> stored table.
TARGETS = {
    "users": schemas.USERS,
    "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
    "payments": schemas.PAYMENTS,
}

# One CSV field: a quoted field with doubled quotes inside, or unquoted text
# without commas or quotes. Possessive quantifiers keep matching linear.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
RECORD_PATTERN = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
FIELD_PATTERN = f",({_FIELD})"
FILE_NAME_PATTERN = r"^(.+?)_([0-9]{8})_[^_]*$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
MONEY_PATTERN = r"^-?[0-9]+\.[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

BOM = "\ufeff"


def target_of(file_name) -> Column:
    """The file name's prefix before ``_<yyyymmdd>_``."""
    return F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)


def split_fields(record: Column) -> Column:
    """The record's raw fields (quotes still on), or null if it is not valid CSV."""
    return F.when(
        record.rlike(RECORD_PATTERN),
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1),
    )


def field_value(raw: Column) -> Column:
    """Unquote one raw field: null when empty and unquoted, quotes undoubled."""
    inner = F.replace(F.regexp_replace(raw, r'^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), inner).when(raw == F.lit(""), F.lit(None)).otherwise(raw)


def parse_value(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of a text field under the rules above; null if it does not parse."""
    if isinstance(dtype, T.LongType):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(MONEY_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(raw.rlike(TIME_PATTERN), raw.try_cast("timestamp_ntz"))
    return raw


def _schema_array(names) -> Column:
    return F.array(*[F.lit(n) for n in names])


def file_headers(upload_lines: DataFrame) -> DataFrame:
    """One row per file: target, header names and header problems.

    Adds ``missing_columns`` (all absent schema columns), ``unknown_columns``
    and ``bad_header`` (an unknown column or a missing required one); files
    whose target is not a known table have every column unknown.
    """
    headers = upload_lines.where(F.col("line_no") == 1).select(
        "file_id",
        "file_name",
        "received_at",
        target_of(F.col("file_name")).alias("target"),
        F.transform(
            split_fields(F.regexp_replace("line", f"^{BOM}", "")), lambda f: field_value(f)
        ).alias("header"),
    )
    missing = F.lit(None).cast("array<string>")
    unknown = F.lit(None).cast("array<string>")
    required_missing = F.lit(None).cast("boolean")
    for prefix, table in TARGETS.items():
        cols = schemas.column_names(table)
        required = [schemas.PRIMARY_KEYS[table], *schemas.REQUIRED[table]]
        is_target = F.col("target") == F.lit(prefix)
        missing = F.when(is_target, F.array_sort(F.array_except(_schema_array(cols), F.col("header")))).otherwise(
            missing
        )
        unknown = F.when(is_target, F.array_sort(F.array_except(F.col("header"), _schema_array(cols)))).otherwise(
            unknown
        )
        required_missing = F.when(
            is_target, F.size(F.array_except(_schema_array(required), F.col("header"))) > 0
        ).otherwise(required_missing)
    unknown = F.coalesce(unknown, F.array_sort(F.coalesce(F.col("header"), F.array().cast("array<string>"))))
    missing = F.coalesce(missing, F.array().cast("array<string>"))
    return headers.select(
        "file_id",
        "file_name",
        "received_at",
        "target",
        "header",
        missing.alias("missing_columns"),
        unknown.alias("unknown_columns"),
        (
            F.col("header").isNull()
            | (F.size(unknown) > 0)
            | F.coalesce(required_missing, F.lit(True))
        ).alias("bad_header"),
    )


def data_records(upload_lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1, non-empty) with their raw fields split out."""
    return upload_lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select(
        "file_id", "line_no", "line", split_fields(F.col("line")).alias("raw_fields")
    )


def records_with_headers(upload_lines: DataFrame) -> DataFrame:
    """Every data record joined with its file's header facts."""
    return data_records(upload_lines).join(file_headers(upload_lines), "file_id")


def typed_records(records: DataFrame, target: str) -> DataFrame:
    """Records of one target as typed rows plus their problems.

    Adds the target table's columns (bound by header name, null when the
    header lacks them) and the flags ``bad_field_count``, ``bad_value`` and
    ``null_required``. The work is split into successive projections
    (unquote, bind, parse, flag) so each expression is built once.
    """
    table = TARGETS[target]
    fields = schemas.SCHEMAS[table].fields
    required = {schemas.PRIMARY_KEYS[table], *schemas.REQUIRED[table]}
    keep = ["file_id", "file_name", "received_at", "target", "line_no", "bad_header"]
    good_count = F.col("raw_fields").isNotNull() & (F.size("raw_fields") == F.size("header"))
    unquoted = records.where(F.col("target") == F.lit(target)).select(
        *keep,
        "header",
        good_count.alias("_good"),
        F.transform("raw_fields", field_value).alias("_values"),
    )
    bound = unquoted.select(
        *keep,
        "_good",
        *[
            F.when(
                F.col("_good") & (F.array_position("header", f.name) > 0),
                F.element_at("_values", F.array_position("header", f.name).cast("int")),
            ).alias(f"_raw_{f.name}")
            for f in fields
        ],
    )
    parsed = bound.select(
        *keep,
        "_good",
        *[F.col(f"_raw_{f.name}") for f in fields],
        *[parse_value(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name) for f in fields],
    )
    bad_value = F.lit(False)
    for f in fields:
        bad_value = bad_value | (F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull())
    null_required = F.lit(False)
    for f in fields:
        if f.name in required:
            null_required = null_required | F.col(f"_raw_{f.name}").isNull()
    return parsed.select(
        *keep[:-1],
        *[f.name for f in fields],
        "bad_header",
        (~F.col("_good")).alias("bad_field_count"),
        (F.col("_good") & bad_value).alias("bad_value"),
        (F.col("_good") & null_required).alias("null_required"),
    )


REASON_ORDER = ("bad_header", "field_count", "bad_value", "null_required")


def record_reason(df: DataFrame) -> Column:
    """The first problem of a record, in the order of ``REASON_ORDER``; null if none."""
    return (
        F.when(F.col("bad_header"), F.lit("bad_header"))
        .when(F.col("bad_field_count"), F.lit("field_count"))
        .when(F.col("bad_value"), F.lit("bad_value"))
        .when(F.col("null_required"), F.lit("null_required"))
    )


def parsed_records(upload_lines: DataFrame) -> DataFrame:
    """Every data record, split and joined with its file's header facts, parsed once.

    The result is checkpointed to the session's checkpoint folder, so the
    regular expressions run once however many checks read the records.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(upload_lines.sparkSession)
    return records_with_headers(upload_lines).checkpoint(eager=True)


def all_typed_records(upload_lines: DataFrame, records: DataFrame | None = None) -> dict[str, DataFrame]:
    """Typed records of every target, from ``records`` or one new parse of the uploads."""
    records = parsed_records(upload_lines) if records is None else records
    return {target: typed_records(records, target) for target in TARGETS}


def record_quarantine(upload_lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Every record with a problem: (file_id, line_no, target, reason).

    Records of files whose target is not a known table count as bad_header.
    """
    records = parsed_records(upload_lines) if records is None else records
    out = records.where(~F.col("target").isin(*TARGETS)).select(
        "file_id", "line_no", "target", F.lit("bad_header").alias("reason")
    )
    for df in all_typed_records(upload_lines, records).values():
        out = out.unionByName(
            df.select("file_id", "line_no", "target", record_reason(df).alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    return out


def file_signatures(upload_lines: DataFrame) -> DataFrame:
    """Per file: line count and an order-independent fingerprint of its lines.

    The fingerprint XORs a 64-bit hash of each (line_no, line); line numbers
    are unique within a file, so equal lines never cancel out. Built with a
    partial aggregate, so a large file is never gathered on one task.
    """
    return upload_lines.groupBy("file_id").agg(
        F.count("*").alias("_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_sig"),
    )


def file_audit(upload_lines: DataFrame) -> DataFrame:
    """One row per file: header problems, record counts, bad records, re-sends."""
    headers = file_headers(upload_lines)
    records = parsed_records(upload_lines)
    typed = all_typed_records(upload_lines, records)
    bad = None
    for df in typed.values():
        counts = df.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(F.col("bad_field_count") | F.col("bad_value") | F.col("null_required")).alias("bad_records"),
        )
        bad = counts if bad is None else bad.unionByName(counts)
    other = (
        records.where(~F.col("target").isin(*TARGETS))
        .groupBy("file_id")
        .agg(F.count("*").alias("records"), F.count_if(F.col("raw_fields").isNull()).alias("bad_records"))
    )
    counts = bad.unionByName(other)
    signatures = file_signatures(upload_lines).join(headers.select("file_id", "file_name"), "file_id")
    first_sent = signatures.groupBy("file_name", "_lines", "_sig").agg(F.min("file_id").alias("_first"))
    resent = signatures.join(first_sent, ["file_name", "_lines", "_sig"]).select(
        "file_id", (F.col("file_id") > F.col("_first")).alias("resent")
    )
    return (
        headers.join(counts, "file_id", "left")
        .join(resent, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "target",
            "missing_columns",
            "unknown_columns",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
            F.coalesce("resent", F.lit(False)).alias("resent"),
        )
    )


def scan_target(upload_lines: DataFrame, target: str) -> DataFrame:
    """Typed rows of every clean file of ``target``.

    A file contributes no rows if its header is bad, or any record has the
    wrong field count or an unparseable value.
    """
    typed = typed_records(records_with_headers(upload_lines), target)
    bad_files = typed.where(F.col("bad_header") | F.col("bad_field_count") | F.col("bad_value")).select("file_id")
    cols = schemas.column_names(TARGETS[target])
    return typed.join(bad_files, "file_id", "left_anti").select("file_id", "line_no", *cols)
