"""Round trips: lines written by Python's csv and json modules parse back exactly."""

from __future__ import annotations

import csv
import io
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.functions.csv_fields import with_visit_record
from shoplens.functions.json_lines import with_purchase_record

# Field text: commas, quotes, spaces, Cyrillic and other non-ASCII, but no line
# breaks (a log line never holds one).
FIELD = st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                       blacklist_characters="\r\n\x00"), max_size=30)


def csv_line(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def classify(spark, lines, fn):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, text string")
    return fn(df, "text").orderBy("i").collect()


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(FIELD, FIELD), min_size=20, max_size=60))
def test_two_field_lines_round_trip(spark, pairs):
    lines = [csv_line(list(p)) for p in pairs]
    rows = classify(spark, lines, with_visit_record)
    for (user, source), line, row in zip(pairs, lines, rows):
        if line == "":
            continue
        assert row.reason is None, line
        assert (row.user_id, row.source) == (user, source), line


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=20, max_size=60))
def test_field_counts(spark, rows_of_fields):
    lines = [csv_line(f) for f in rows_of_fields]
    got = classify(spark, lines, with_visit_record)
    for fields, line, row in zip(rows_of_fields, lines, got):
        want = None if len(fields) == 2 else f"fields_{len(next(csv.reader([line])))}"
        assert row.reason == want, line


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(FIELD, st.none() | FIELD,
                          st.dictionaries(st.text(max_size=5), st.integers() | FIELD,
                                          max_size=2),
                          st.booleans()),
                min_size=20, max_size=60))
def test_json_objects_round_trip(spark, records):
    lines = []
    for user, category, extra, ascii_only in records:
        obj = {k: v for k, v in extra.items() if k not in ("user_id", "category")}
        obj.update({"category": category, "user_id": user})
        lines.append(json.dumps(obj, ensure_ascii=ascii_only))
    rows = classify(spark, lines, with_purchase_record)
    for (user, category, _, _), line, row in zip(records, lines, rows):
        assert (row.reason, row.user_id, row.category) == (None, user, category), line
