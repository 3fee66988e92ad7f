"""Reference parsers for landing files, independent of the library, used to verify its readers and loads."""

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta

from tests.support import run_sql


def read_feed_files(
    folder: str, listing_sql: str, feed: str
) -> Iterator[tuple[str, date, bytes]]:
    """Return the path, load date and content of each ``feed`` file selected by ``listing_sql``."""
    files_sql = f"SELECT file_path, load_date, file_bytes FROM ({listing_sql}) JOIN landing_files USING (file_path)"
    return (
        tuple(row.values())
        for row in run_sql(folder, f"{files_sql} WHERE feed = '{feed}'").to_pylist()
    )


def parse_csv_rows(content: bytes) -> list[list[str | None]]:
    lines = filter(
        None, content.decode("utf-8-sig", "replace").replace("\r\n", "\n").split("\n")
    )
    return [
        [field or None for field in fields]
        for fields in csv.reader(lines, delimiter=";")
    ][1:]


def transaction_rows(content: bytes) -> Iterator[tuple]:
    """Yield feed rows, without the file date, for lines with seven fields and a valid or empty timestamp."""
    for fields in parse_csv_rows(content):
        if len(fields) == 7 and re.fullmatch(
            r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)?", fields[1] or ""
        ):
            with suppress(ValueError):
                yield fields[0], fields[1] and datetime.fromisoformat(
                    fields[1]
                ), *fields[2:]


def parse_sheet_rows(
    content: bytes, column_letters: str, date_column: str = ""
) -> list[tuple]:
    """Return the row number and selected column values for each data row, or no rows if the file is truncated."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*(worksheets/\w+\.xml)',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]

    def parse_cell(column: str, attributes: str, markup: str):
        cell_text = (
            shared_strings[int(extract_text(markup))]
            if 't="s"' in attributes
            else extract_text(markup)
        )
        if column != date_column:
            return cell_text or None
        if 't="' not in attributes:
            return epoch + timedelta(days=int(float(cell_text)))
        return (
            date.fromisoformat(cell_text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", cell_text)
            else None
        )

    rows = []
    for row_number, row_xml in re.findall(
        r'<row r="(\d+)"[^>/]*>(.*?)</row>', parts[f"xl/{sheet_path}"]
    ):
        if cells := {
            cell[0]: parse_cell(*cell)
            for cell in re.findall(r'<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', row_xml)
        }:
            rows.append((int(row_number), *map(cells.get, column_letters)))
    return rows[1:]
