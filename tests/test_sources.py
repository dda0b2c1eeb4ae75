"""Writers and readers: lossless CSV, guarded writes, partition file counts and JDBC."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from creditflow.sources import (
    run_dir,
    write_parquet,
    write_unless_empty,
)

SCHEMA = "id long, s string, t timestamp, x double"

# Made-up text cells: empty, padded, multi-line with quotes, tab and non-ASCII.
ROWS = [
    (1, "", dt.datetime(2020, 1, 1, 3, 4, 5, 123456), float("nan")),
    (2, None, None, None),
    (3, "  padded  ", dt.datetime(2021, 5, 6, 7, 8, 9), 1.5),
    (4, 'two\nlines "quoted", comma', dt.datetime(2022, 1, 1), -0.25),
    (5, "\ttab, ünïcödé ✓", dt.datetime(2023, 1, 1), 2.0),
]


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_empty_input_keeps_earlier_output(spark):
    uri = run_dir(spark, "test-guard")
    write_parquet(spark.range(3), uri)
    wrote = write_unless_empty(spark.range(0), lambda d: write_parquet(d, uri))
    assert wrote is False
    assert spark.read.parquet(uri).count() == 3


def test_loan_csv_keeps_descriptions_with_line_breaks(spark, tmp_path):
    from creditflow.plans.modelling import read_loans_csv

    # A made-up delivery whose first description has a line break and commas.
    (tmp_path / "loans.csv").write_text('id,desc,loan_amnt\n1,"first line\nsecond, with, commas",500\n2,short,700\n')
    rows = read_loans_csv(spark, f"file://{tmp_path}/loans.csv").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "first line\nsecond, with, commas", 500), (2, "short", 700)]
