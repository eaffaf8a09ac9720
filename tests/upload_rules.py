"""A plain-Python, one-file-at-a-time reading of the upload rules.

It is deliberately simple and sequential, and serves only as the expected
answer for the Spark implementation on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

COLUMNS = {
    "users": ["user_id", "first_name", "last_name", "email", "phone", "signup_date", "loyalty_status", "country"],
    "orders": ["order_id", "user_id", "order_date", "status", "payment_method", "shipping_address", "total_amount"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
    "payments": ["payment_id", "order_id", "payment_method", "amount", "payment_status", "payment_date",
                 "transaction_id"],
}
OPTIONAL = {
    "users": {"phone", "signup_date", "loyalty_status", "country"},
    "orders": {"shipping_address"},
    "order_items": set(),
    "payments": set(),
}
TYPES = {
    "user_id": "int", "order_id": "int", "order_item_id": "int", "payment_id": "int", "product_id": "int",
    "quantity": "int", "signup_date": "date", "order_date": "time", "payment_date": "time",
    "total_amount": "money", "unit_price": "money", "line_total": "money", "amount": "money",
}
KEYS = {"users": "user_id", "orders": "order_id", "order_items": "order_item_id", "payments": "payment_id"}
UNIQUE = {"users": ["email"], "payments": ["transaction_id"]}
REFS = {"orders": [("user_id", "users")], "order_items": [("order_id", "orders"), ("product_id", "products")],
        "payments": [("order_id", "orders")]}
TABLE = {"users": "shop_users", "orders": "shop_orders", "order_items": "shop_order_items",
         "payments": "shop_payments", "products": "shop_products"}


def tokenize(record: str):
    """Fields of one CSV record as values (None for an empty unquoted field), or None if malformed."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, buf = i + 1, []
            while True:
                k = record.find('"', j)
                if k < 0:
                    return None
                buf.append(record[j:k])
                if k + 1 < n and record[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i < n and record[i] != ",":
                return None
        else:
            k = record.find(",", i)
            end = n if k < 0 else k
            text = record[i:end]
            if '"' in text:
                return None
            fields.append(text if text != "" else None)
            i = end
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(None)
            return fields


def parse(value: str, kind: str):
    if kind == "int":
        return int(value) if re.fullmatch(r"[+-]?[0-9]+", value) and abs(int(value)) < 2**63 else ValueError
    if kind == "money":
        return value if re.fullmatch(r"-?[0-9]+\.[0-9]{2}", value) and len(value.lstrip("-")) <= 19 else ValueError
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return ValueError
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return ValueError
    if kind == "time":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?", value)
        if not m:
            return ValueError
        try:
            return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}:{m.group(3)}:{m.group(4)}")
        except ValueError:
            return ValueError
    return value


def target_of(name: str) -> str:
    m = re.match(r"^(.+?)_([0-9]{8})_[^_]*$", name)
    return m.group(1) if m else ""


def examine_file(lines: pd.DataFrame):
    """(target, header problems, records as [(line_no, problem, values)])."""
    lines = lines.sort_values("line_no")
    name = lines["file_name"].iloc[0]
    target = target_of(name)
    header_line = lines[lines.line_no == 1]["line"].iloc[0]
    header = tokenize(header_line[1:] if header_line.startswith("\ufeff") else header_line)
    cols = COLUMNS.get(target)
    if cols is None or header is None:
        missing, unknown, bad_header = [], sorted(h for h in (header or []) if h is not None), True
    else:
        missing = sorted(set(cols) - set(header))
        unknown = sorted(set(h for h in header if h is not None) - set(cols))
        bad_header = bool(unknown) or any(c not in OPTIONAL[target] for c in missing)
    records = []
    for row in lines[(lines.line_no > 1) & (lines.line != "")].itertuples():
        fields = tokenize(row.line)
        if cols is None or header is None:
            records.append((row.line_no, "bad_header", None, None))
            continue
        if fields is None or len(fields) != len(header):
            records.append((row.line_no, "bad_header" if bad_header else "field_count", None, "field_count"))
            continue
        values, bad, null_req = {}, False, False
        for c in cols:
            raw = fields[header.index(c)] if c in header else None
            if raw is None:
                values[c] = None
                if c not in OPTIONAL[target]:
                    null_req = True
                continue
            v = parse(raw, TYPES.get(c, "text"))
            if v is ValueError:
                bad = True
            values[c] = v
        problem = "bad_value" if bad else "null_required" if null_req else None
        records.append((row.line_no, "bad_header" if bad_header else problem, values, problem))
    return target, missing, unknown, bad_header, records


def sequential_append(upload_lines: pd.DataFrame, tables: dict[str, pd.DataFrame]):
    stored = {
        ("users", "user_id"): set(tables["shop_users"].user_id.dropna().astype("int64")),
        ("users", "email"): set(tables["shop_users"].email.dropna()),
        ("orders", "order_id"): set(tables["shop_orders"].order_id.dropna().astype("int64")),
        ("order_items", "order_item_id"): set(tables["shop_order_items"].order_item_id.dropna().astype("int64")),
        ("payments", "payment_id"): set(tables["shop_payments"].payment_id.dropna().astype("int64")),
        ("payments", "transaction_id"): set(tables["shop_payments"].transaction_id.dropna()),
        ("products", "product_id"): set(tables["shop_products"].product_id.dropna().astype("int64")),
    }
    out = {}
    for file_id, lines in sorted(upload_lines.groupby("file_id"), key=lambda kv: kv[0]):
        target, _, _, bad_header, records = examine_file(lines)
        ok = not bad_header and target in COLUMNS and all(r[1] in (None, "null_required") for r in records)
        ok = ok and all(r[1] is None for r in records)
        if ok:
            kinds = [KEYS[target]] + UNIQUE.get(target, [])
            for kind in kinds:
                vals = [r[2][kind] for r in records if r[2][kind] is not None]
                if len(vals) != len(set(vals)) or any(v in stored[(target, kind)] for v in vals):
                    ok = False
            for column, parent in REFS.get(target, []):
                key = KEYS.get(parent, "product_id")
                if any(r[2][column] not in stored[(parent, key)] for r in records if r[2][column] is not None):
                    ok = False
        if ok:
            for kind in [KEYS[target]] + UNIQUE.get(target, []):
                stored[(target, kind)].update(r[2][kind] for r in records if r[2][kind] is not None)
        out[file_id] = (len(records), "loaded" if ok else "rejected")
    return out
