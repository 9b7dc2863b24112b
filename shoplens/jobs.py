"""Batch jobs that write their results: the entry points a scheduler runs.

Each ``run_*`` function reads the raw tables from ``tables_dir``, writes every
output below ``out_dir`` as a new committed version (``shoplens.sources.sinks``)
and returns the paths it wrote.  A rerun publishes new versions that replace the
old ones whole; a run stopped half-way leaves the previous versions current.

Where several outputs share an expensive intermediate (the parsed logs), the
intermediate is written once and read back, which also cuts the lineage: a lost
executor re-reads the written table instead of re-parsing the raw logs.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import session
from shoplens.operators.filtering import keep_rows
from shoplens.plans import attribution, exports, issues, logs, periods, plates, sales, text, trips
from shoplens.sources.files import read_log_files, read_sales_csv
from shoplens.sources.logs import distinct_lines
from shoplens.sources.sinks import current_version, read_current, write_csv, write_parquet, write_text_value
from shoplens.sources.tables import read_table


def _out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def run_issue_normalisation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the normalised issues and quarantine the rows without a date."""
    normalized = issues.load_normalized(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    written = {
        "issues": write_parquet(normalized.select("issue_id", "publisher", "raw_date", "issued_at"),
                                _out(out_dir, "issues")),
        "issue_rejects": write_parquet(
            normalized.where(F.col("issued_at").isNull())
            .select("issue_id", "publisher", "raw_date", "reason"),
            _out(out_dir, "issue_rejects")),
    }
    normalized.unpersist()
    return written


def run_period_expansion(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write one row per requested day, and the requests that gave no day."""
    return {
        "requested_days": write_parquet(periods.expand_date_ranges(spark, tables_dir),
                                        _out(out_dir, "requested_days")),
        "requests_without_days": write_parquet(periods.requests_without_days(spark, tables_dir),
                                               _out(out_dir, "requests_without_days")),
    }


def _log_lines(spark: SparkSession, tables_dir: str | None, log: str,
               files: str | None) -> DataFrame:
    """A log's raw lines: from its log files when a path is given, else from its table."""
    if files:
        return read_log_files(spark, files)
    return read_table(spark, tables_dir, f"{log}_log")


def write_parsed_logs(spark: SparkSession, tables_dir: str | None, out_dir: str,
                      purchase_files: str | None = None,
                      visit_files: str | None = None) -> dict[str, str]:
    """Parse both logs once: typed tables and quarantines of malformed lines."""
    written = {}
    sources = {"purchase": purchase_files, "visit": visit_files}
    for log, classify, columns in (
            ("purchase", logs.classify_purchase_lines, logs.PURCHASE_COLUMNS),
            ("visit", logs.classify_visit_lines, logs.VISIT_COLUMNS)):
        raw = _log_lines(spark, tables_dir, log, sources[log])
        # Both outputs read the classified lines, so they are kept; only refused
        # lines need their raw text, so valid lines are kept without it.
        slim = classify(raw, dedupe=False).withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line")))
        classified = slim.persist(StorageLevel.MEMORY_AND_DISK)
        written[f"{log}s"] = write_parquet(
            distinct_lines(keep_rows(classified, F.col("reason").isNull(), columns)),
            _out(out_dir, f"{log}s"))
        written[f"{log}_rejects"] = write_parquet(logs.rejects_from(classified),
                                                  _out(out_dir, f"{log}_rejects"))
        classified.unpersist()
    return written


def run_log_parsing(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Typed purchase and visit tables, their quarantines and the purchase lookup."""
    written = write_parsed_logs(spark, tables_dir, out_dir)
    purchases = read_current(spark, _out(out_dir, "purchases"))
    written["purchase_lookup"] = write_parquet(
        logs.lookup_from(purchases).select("user_id", "category"),
        _out(out_dir, "purchase_lookup"))
    return written


def run_funnel(spark: SparkSession, tables_dir: str | None, out_dir: str,
               purchase_files: str | None = None,
               visit_files: str | None = None) -> dict[str, str]:
    """Parse both logs, quarantine malformed lines, write the funnel CSV.

    The logs come from the tables in ``tables_dir`` or, when given, straight
    from raw log files (``purchase_files``, ``visit_files``).
    """
    written = write_parsed_logs(spark, tables_dir, out_dir, purchase_files, visit_files)
    purchases = read_current(spark, _out(out_dir, "purchases"))
    visits = read_current(spark, _out(out_dir, "visits"))
    # Written first, the lookup leaves Spark free to split a hot visitor in the join.
    funnel = logs.funnel_from(visits, session.written(logs.lookup_from(purchases), "lookup"))
    written["funnel"] = write_csv(funnel.select("user_id", "source", "category"),
                                  _out(out_dir, "funnel"))
    return written


def run_plate_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    return {"validated_plates": write_parquet(plates.validate_plates(spark, tables_dir),
                                              _out(out_dir, "validated_plates"))}


def run_line_count(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the total line count as one line of text."""
    return {"line_count": write_text_value(text.line_count(spark, tables_dir), "lines",
                                           _out(out_dir, "line_count"))}


def run_sales_report(spark: SparkSession, tables_dir: str | None, out_dir: str,
                     export: str | None = None) -> dict[str, str]:
    """The sales report folder: typed rows, rejects, customer profile and four reports.

    The input is the ``shop_orders`` table in ``tables_dir`` or, when given, the
    CSV ``export`` itself.  The typed rows are written first and every report
    reads them back, so the export is parsed once.  The reports and the profile
    are ordered tables in one folder, replaced together.
    """
    raw = read_sales_csv(spark, export) if export else read_table(spark, tables_dir,
                                                                   "shop_orders")
    written = {"sales_rows": write_parquet(sales.typed_sales(raw),
                                           _out(out_dir, "sales_rows"))}
    typed = read_current(spark, _out(out_dir, "sales_rows"))
    written["sales_rejects"] = write_parquet(sales.rejects_of(typed), _out(out_dir, "sales_rejects"))
    folder = sales.write_report_folder(sales.completed(typed), _out(out_dir, "sales_report"))
    written["customer_profile"] = f"{folder}/{sales.PROFILE}"
    return written | {f"report_{name}": f"{folder}/{name}" for name, _, _ in sales.REPORTS}


def read_sales_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One written table: shipping, product, month or quarter, in key order, or customer_profile."""
    return spark.read.parquet(f"{current_version(spark, _out(out_dir, 'sales_report'))}/{name}")


def run_attribution(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    return {"attributed_purchases": write_parquet(attribution.last_touch_attribution(spark, tables_dir),
                                                  _out(out_dir, "attributed_purchases"))}


def run_export_loading(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Typed rows of the sales export files, and the refused records."""
    records = exports.classify_records(read_table(spark, tables_dir, "sales_exports")).persist(StorageLevel.MEMORY_AND_DISK)
    written = {"sales_exports": write_parquet(exports.typed_exports(records), _out(out_dir, "sales_exports")),
               "sales_export_rejects": write_parquet(exports.refused_records(records), _out(out_dir, "sales_export_rejects"))}
    records.unpersist()
    return written


def run_lookup_history(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    return {"purchase_lookup_history": write_parquet(logs.purchase_lookup_history(spark, tables_dir),
                                                     _out(out_dir, "purchase_lookup_history"))}


def run_trips(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Trips of vehicles, and misread plates with the known plate they are taken for."""
    return {"plate_trips": write_parquet(trips.plate_trips(spark, tables_dir), _out(out_dir, "plate_trips")),
            "misread_plates": write_parquet(plates.match_misread_plates(spark, tables_dir), _out(out_dir, "misread_plates"))}


JOBS = {
    "history": run_lookup_history,
    "trips": run_trips,
    "attribution": run_attribution,
    "exports": run_export_loading,
    "issues": run_issue_normalisation,
    "periods": run_period_expansion,
    "logs": run_log_parsing,
    "funnel": run_funnel,
    "plates": run_plate_validation,
    "line-count": run_line_count,
    "sales-report": run_sales_report,
}
