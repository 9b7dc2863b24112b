"""Sales export files against a reader that goes character by character."""

from __future__ import annotations

import os
import re

import pytest

from shoplens.functions.csv_records import MISSING
from shoplens.plans import exports
from shoplens.sources.tables import read_table
from tests.conftest import data_root

HEADER = "Customer ID,Product Type,Order Status,Payment Method,Total Price,Purchase Date,Shipping Type,Add-on Total,Comment"
# Made-up files: each line end, quoted breaks, short and long records, open quotes.
FILES = {
    "lf": f"{HEADER}\n1,Phone,Completed,Cash,10.5,2024-01-02,Express,0,fine\n\n   \n2,Phone,Completed\n3,a,b,c,1,2024-01-02,d,1,e,f\n4",
    "crlf": f"﻿{HEADER}\r\n1,NA,\"N/A\",Cash,NaN,2024-02-30,\"Ex\r\npress\",1,\"say \"\"hi\"\", now\"\r\n,,,,,,,,\r\n",
    "cr": f"{HEADER}\r1,Phone,\"None\",Cash,1e3,2024/01/02,Express,-2,\"a\rb\"\r2, NA ,x,y,1,2024-01-02 10:00:00,z,1,\"\"\r",
    "open": f"{HEADER}\n1,Phone,Completed,Cash,1,2024-01-02,Express,0,ok\n2,Phone,\"Completed,Cash\n3,x\n",
    "order": "Comment,Store Code,\"Total Price\",Customer ID\nwell,7,3.25,99\n\"x\"y,8,1,+5\n",
    "header": HEADER, "empty": "", "blank": "\n \n",
}


def plain_records(text: str) -> list[tuple[list[str], bool]]:
    """(fields, whether a quote stays open) per record that isn't blank."""
    text = text.removeprefix("﻿")
    out, fields, field, i, raw, quoted = [], [], "", 0, "", False
    while i <= len(text):
        c = text[i:i + 1]
        if quoted:
            if not c:
                out.append(([*fields, field], True))
                break
            if text[i:i + 2] == '""':
                field, i = field + '"', i + 1
            elif c == '"':
                quoted = False
            else:
                field += c
        elif c == '"' and not field and raw[-1:] in ("", ","):
            quoted = True
        elif c == ",":
            fields.append(field)
            field = ""
        elif c in ("\r", "\n", ""):
            if raw.strip(" "):
                out.append(([*fields, field], False))
            i += text[i:i + 2] == "\r\n"
            fields, field, raw, i = [], "", "", i + 1
            continue
        else:
            field += c
        raw, i = raw + c, i + 1
    return out


def expected(files: dict[str, str]) -> tuple[dict, dict]:
    """Texts by (file, record number), and refusal reasons."""
    kept, refused = {}, {}
    for name, text in files.items():
        for n, (fields, is_open) in enumerate(records := plain_records(text)):
            if n and (is_open or len(fields) > len(records[0][0])):
                refused[name, n] = exports.OPEN_QUOTE if is_open else exports.TOO_MANY_FIELDS
            elif n:
                own = dict(zip(records[0][0], fields, strict=False))
                kept[name, n] = {c: None if (v := own.get(h)) in MISSING else v for c, h in exports.COLUMNS.items()}
    return kept, refused


def check(table, files: dict[str, str]) -> None:
    kept, refused = expected(files)
    classified = exports.classify_records(table)
    texts = {(r.file_name, r.record_no): {c: r[c] for c in exports.COLUMNS} for r in classified.where("reason is null").collect()}
    assert texts == kept
    assert {(r.file_name, r.record_no): r.reason for r in exports.refused_records(classified).collect()} == refused
    typed = {(r.file_name, r.record_no): r for r in exports.typed_exports(classified).collect()}
    assert set(typed) == set(kept)
    for key, own in kept.items():
        row = typed[key]
        assert (row.comment, row.order_status) == (own["comment"], own["order_status"])
        amount = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", own["total_price"] or "")
        assert row.total_price == (float(amount[0]) if amount else None)


def test_made_up_files(spark):
    table = spark.createDataFrame(list(FILES.items()), "file_name string, content string")
    check(table, FILES)
    rows = {(r.file_name, r.record_no): r for r in exports.typed_exports(exports.classify_records(table)).collect()}
    assert rows["lf", 2].total_price is None and ("lf", 3) not in rows and rows["lf", 4].customer_id == 4
    assert rows["order", 2].comment == "xy" and rows["order", 2].customer_id == 5 and rows["cr", 2].product_type == " NA "


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_delivered_files(spark, folder):
    table = read_table(spark, os.path.join(data_root(), folder), "sales_exports")
    check(table, {r.file_name: r.content or "" for r in table.collect()})


def test_long_fields(spark):
    """A field of a million characters with many quotes, and a record of many fields."""
    text = 'Comment\n"' + 'ab""' * 200_000 + '"\n' + "x," * 50_000 + "\n"
    table = spark.createDataFrame([("f", text)], "file_name string, content string")
    assert exports.typed_exports(exports.classify_records(table)).first().comment == 'ab"' * 200_000
    assert exports.refused_records(exports.classify_records(table)).first().reason == exports.TOO_MANY_FIELDS
