"""Writing jobs: file formats, restart-safe versions and the file-by-file upsert."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

from shoplens import jobs
from tests.tables import write_tables

# Made-up logs with awkward text for the CSV writer.
PURCHASES = ['{"user_id": "user_id", "category": "category"}',
             '{"user_id": "a", "category": "Books, \\"rare\\""}',
             '{"user_id": " b ", "category": "  spaced  "}']
VISITS = ["user_id,source", 'a,"x, y"', '" b ",email', "c,email"]


def test_line_count_text(spark, tmp_path):
    t0 = __import__("datetime").datetime(2024, 1, 1)
    tables = write_tables(spark, str(tmp_path / "t"), text_files=[
        ("a", t0, "g\ng\ng\n"), ("b", t0, "a\rb\n"), ("c", t0, "g\ng\ng"), ("d", t0, "")])
    path = jobs.run_line_count(spark, tables, str(tmp_path / "out"))["line_count"]
    text = "".join(open(p).read() for p in glob.glob(f"{path}/part-*"))
    assert text == "6\n"


def test_command_line(spark, sf0001, tmp_path, capsys):
    from shoplens.__main__ import main
    assert main(["line-count", "--tables", sf0001, "--out", str(tmp_path)]) == 0
    name, path = capsys.readouterr().out.strip().split("\t")
    assert name == "line_count" and path.startswith(str(tmp_path))
