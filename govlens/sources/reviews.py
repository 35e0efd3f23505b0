"""Workbooks that reviewers fill in by hand: one reviewed column record per row."""

from __future__ import annotations

import datetime as dt
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from govlens.sources import xlsx
from govlens.sources.landing import ROWS_PER_BATCH, spread_by_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_COLUMNS = ("table_id", "column_id", "data_steward", "security_classification", "certification_level", "comment")
COLUMNS = TEXT_COLUMNS[:5] + ("reviewed_on", "comment", "source_file")
REVIEW_SCHEMA = ", ".join(f"{c} {'date' if c == 'reviewed_on' else 'string'}" for c in COLUMNS)

# Spreadsheets count days from here.
DAY_ZERO = dt.date(1899, 12, 30)
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def typed_cell(cell, shared):
    """A cell's type and text, or None when it holds nothing."""
    text = xlsx.cell_value(cell, shared)
    return None if text in (None, "") else (cell.get("t", "n"), text)


def text_of_cell(cell) -> str | None:
    """A cell's text; None for error cells and missing-value tokens."""
    return None if cell is None or cell[0] == "e" else xlsx.clean_value(cell[1])


def date_of_cell(cell) -> dt.date | None:
    """The date in a cell: a number of days, or text such as 2026-10-01."""
    if cell is None:
        return None
    kind, text = cell
    try:
        if kind == "n":
            date = DAY_ZERO + dt.timedelta(days=int(float(text)))
        elif kind in ("s", "str", "inlineStr", "d") and _DATE.fullmatch(text):
            date = dt.date.fromisoformat(text)
        else:
            return None
    except (ValueError, OverflowError):
        return None
    return date if date.year >= 1900 else None


def reviews_of_workbook(path: str, content):
    """A workbook's reviews in batches of rows; none if it cannot be read to its end."""
    try:
        book = xlsx.Workbook(bytes(content))
        header = {}
        for number, cells in book.rows(typed_cell):
            if number == 1:
                header = {column: text for column, (_, text) in cells.items()}
    except xlsx.NotAWorkbook:
        return
    found = xlsx.match_header(header, COLUMNS[:-1])["positions"]
    place = {name: min(columns, default=None) for name, columns in found.items()}
    batch = []
    for number, cells in book.rows(typed_cell):
        if number > 1 and cells:
            values = [(date_of_cell if c == "reviewed_on" else text_of_cell)(cells.get(place[c])) for c in COLUMNS[:-1]]
            batch.append([*values, path])
            if len(batch) >= ROWS_PER_BATCH:
                yield batch
                batch = []
    if batch:
        yield batch


def _review_batches(batches):
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            for rows in reviews_of_workbook(path, content):
                yield pd.DataFrame(rows, columns=list(COLUMNS), dtype=object)


def review_ingest(files: DataFrame) -> DataFrame:
    """One row per reviewed record of every readable workbook in ``files`` (path,
    content), whatever its name. Files that are damaged, encrypted, empty or of
    another format give no rows. Columns are found by their header; a formula cell
    gives its stored result, an error cell NULL."""
    return spread_by_file(files).mapInPandas(_review_batches, REVIEW_SCHEMA)
