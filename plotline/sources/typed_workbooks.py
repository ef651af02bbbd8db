"""Reader of property workbooks as delivered, with native number and date cells.

A workbook states for each cell a style, and for each style a number format. A number is
a date if its format shows one; it then counts days. Sheets are read as streams, so a
task holds a batch of rows of one workbook and never a whole sheet. Many workbooks are read
in parallel; a workbook itself is a zip file and cannot be split.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline import schemas
from plotline.functions.text import clean_text, parse_day_month_year, parse_whole_number
from plotline.sources.property_files import column_number, shared_strings, sheet_path
from plotline.sources.store import TableStore

SHEET = "PROPERTIES"
#: The fields of a property in the order of the result.
FIELDS = ["id", "subject_id", *schemas.PROPERTY_TEXT_COLUMNS, "completed_on"]
#: Numbers of the built-in formats that show a date, also those of East Asian editions.
DATE_FORMATS = frozenset([*range(14, 18), 22, *range(27, 37), *range(50, 59)])
BATCH_ROWS = 10_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
#: Parts of a format code that are shown as they are, and colours or conditions in brackets.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')


def shows_date(code: str) -> bool:
    """Whether a number format shows a day, month or year. An m alone may stand for minutes."""
    plain = _LITERAL.sub("", code.split(";")[0]).lower()
    return "d" in plain or "y" in plain


def date_styles(book: zipfile.ZipFile) -> set[int]:
    """The cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    own = {int(f.get("numFmtId")): shows_date(f.get("formatCode") or "") for f in root.iter(f"{_MAIN}numFmt")}
    styles = root.find(f"{_MAIN}cellXfs")
    formats = [int(style.get("numFmtId") or 0) for style in (styles if styles is not None else [])]
    return {i for i, number in enumerate(formats) if own.get(number, number in DATE_FORMATS)}


def day_of(number: Decimal, from_1904: bool) -> dt.date | None:
    """The date that a cell's number stands for. The 29th of February 1900, which spreadsheets count, is none."""
    days = int(number)
    if from_1904:
        first = dt.date(1904, 1, 1)
    elif days == 60:
        return None
    else:
        first = dt.date(1899, 12, 30 + (days < 60))
    try:
        return first + dt.timedelta(days=days)
    except OverflowError:
        return None


def _day_text(day: dt.date | None) -> str | None:
    return f"{day.day}.{day.month}.{day.year:04}" if day else None


def cell_text(cell: ElementTree.Element, shared: list[str], dates: set[int], from_1904: bool) -> str | None:
    """A cell as text: numbers as plain digits, dates as day.month.year, errors and blank cells as null."""
    kind = cell.get("t") or "n"
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    value = cell.findtext(f"{_MAIN}v")
    if value is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "d":
        return _day_text(dt.date.fromisoformat(value[:10]))
    if kind != "n":
        return value
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    if int(cell.get("s") or 0) in dates:
        return _day_text(day_of(number, from_1904))
    return format(number.normalize(), "f")


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]] | None:
    """Rows of the sheet as their number and the text of each column, or None if there is no such sheet."""
    book = zipfile.ZipFile(io.BytesIO(content))
    path = sheet_path(book, sheet)
    if path is None:
        return None

    def rows() -> Iterator[tuple[int, dict[int, str | None]]]:
        shared, dates = shared_strings(book), date_styles(book)
        settings = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        number = 0
        with book.open(path) as stream:
            for _, row in ElementTree.iterparse(stream):
                if row.tag != f"{_MAIN}row":
                    continue
                number = int(row.get("r") or number + 1)
                cells, column = {}, -1
                for cell in row.findall(f"{_MAIN}c"):
                    column = column_number(cell.get("r")) if cell.get("r") else column + 1
                    cells[column] = cell_text(cell, shared, dates, from_1904)
                row.clear()
                yield number, cells

    return rows()


def _parse(sheet: str, strict: bool):
    def records(workbook: int, dataset: str, content: bytes) -> Iterator[list]:
        rows = sheet_rows(content, sheet)
        if rows is None:
            if strict:
                raise ValueError(f"workbook {workbook} has no sheet {sheet!r}")
            yield [workbook, None, dataset, *[None] * len(FIELDS)]
            return
        columns: dict[str, int] = {}
        for number, cells in rows:
            if number == 1:
                for column, header in sorted(cells.items()):
                    field = schemas.PROPERTY_HEADER_MAP.get((header or "").strip())
                    if field:
                        columns.setdefault(field, column)
            else:
                yield [workbook, number - 1, dataset, *[cells.get(columns.get(field, -1)) for field in FIELDS]]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["workbook_id", "row", "dataset", *FIELDS]
        for batch in batches:
            for file in batch.itertuples(index=False):
                held = []
                for record in records(file.workbook_id, file.dataset, file.content):
                    held.append(record)
                    if len(held) == BATCH_ROWS:
                        yield pd.DataFrame(held, columns=names).astype({"row": "Int64"})
                        held = []
                if held:
                    yield pd.DataFrame(held, columns=names).astype({"row": "Int64"})

    return parse


def import_typed_workbooks(store: TableStore, workbooks: DataFrame, sheet: str = SHEET, strict: bool = True) -> DataFrame:
    """One cleaned and typed row per line of every workbook's sheet.

    `workbooks` has workbook_id, dataset and the file's content. Columns are matched by trimmed header; the
    first of equal headers counts, unknown ones are dropped and missing ones give null. `row` is the
    line's place below the header. Lines without any value are counted, but left out. A
    workbook without the sheet fails the job, which names it. With strict off such workbooks give
    no rows and are listed in the table `rejected_workbooks`.
    """
    texts = ", ".join(f"{field} string" for field in FIELDS)
    files = workbooks.select("workbook_id", "dataset", "content")
    parsed = store.stage(
        files.mapInPandas(_parse(sheet, strict), f"workbook_id bigint, row bigint, dataset string, {texts}"), "workbooks"
    )
    store.publish(parsed.where("row IS NULL").select("workbook_id", "dataset"), "rejected_workbooks")
    cleaned = parsed.where("row IS NOT NULL").withColumns({field: clean_text(F.col(field)) for field in FIELDS})
    typed = cleaned.withColumns(
        {
            "id": parse_whole_number("id"),
            "subject_id": parse_whole_number("subject_id"),
            "completed_on": parse_day_month_year("completed_on"),
        }
    )
    return typed.where(F.coalesce(*(F.col(field).cast("string") for field in FIELDS)).isNotNull())
