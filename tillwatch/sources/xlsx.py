"""Decode the first sheet of XLSX workbooks into rows of cell text inside Spark tasks.

Spark has no XLSX reader, so this is the only place where feed data is parsed in Python. Casting and
validation are done with Spark expressions in :mod:`tillwatch.sources.workbooks`.
"""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

SHEET_ROWS = pa.schema(
    [
        ("file_path", pa.string()),
        ("load_date", pa.date32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("numeric", pa.list_(pa.bool_())),
        ("date1904", pa.bool_()),
        ("error", pa.string()),
    ]
)

_BATCH_ROWS = 20_000

# Exceptions raised when unzipping or parsing a truncated, encrypted or corrupt workbook.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    SyntaxError,
    LookupError,
    ValueError,
    RuntimeError,
)


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_path``, ``load_date`` and ``file_bytes`` into :data:`SHEET_ROWS` batches.

    The first ``width`` columns are kept and the header is dropped. A corrupt workbook yields a single row
    with its ``error`` and no partial data, so each sheet is buffered in compact Arrow batches until fully parsed.
    """
    for batch in batches:
        for path, load_date, content in zip(
            batch["file_path"], batch["load_date"], batch["file_bytes"]
        ):
            file_metadata, decoded_batches = {
                "file_path": path.as_py(),
                "load_date": load_date.as_py(),
            }, []
            rows = islice(_read_first_sheet(content.as_py(), width), 1, None)
            try:
                while chunk := [
                    file_metadata | row for row in islice(rows, _BATCH_ROWS)
                ]:
                    decoded_batches.append(
                        pa.RecordBatch.from_pylist(chunk, SHEET_ROWS)
                    )
            except _DAMAGE as exc:
                error_row = file_metadata | {"error": f"{type(exc).__name__}: {exc}"}
                decoded_batches = [pa.RecordBatch.from_pylist([error_row], SHEET_ROWS)]
            yield from decoded_batches


def _read_first_sheet(content: bytes, width: int) -> Iterator[dict]:
    """Yield the non-empty rows of the first sheet in tab order, which may differ from ZIP archive order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        namespace = workbook.tag.removesuffix("workbook")
        rels = list(ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")))
        part_paths = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in rels
        }
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        sheet_path = part_paths[
            [value for name, value in first_sheet.items() if name.endswith("}id")][0]
        ]
        date1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        shared_strings = [
            _extract_rich_text(item, namespace)
            for rel in rels
            if rel.attrib["Type"].endswith("/sharedStrings")
            and part_paths[rel.get("Id")] in archive.namelist()
            for item in _iter_elements(
                archive, part_paths[rel.get("Id")], namespace + "si"
            )
        ]
        row_no = 0
        for row in _iter_elements(archive, sheet_path, namespace + "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"impossible row number {row_no}")
            if values := _parse_row_values(row, shared_strings, namespace):
                cells, numeric_flags = zip(
                    *(
                        values.get(column, (None, False))
                        for column in range(1, width + 1)
                    )
                )
                yield {
                    "row_no": row_no,
                    "cells": cells,
                    "numeric": numeric_flags,
                    "date1904": date1904,
                }


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Stream the XML elements matching ``tag``, clearing each after use to free memory."""
    with archive.open(part_path) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_values(
    row: Element, shared_strings: list[str], namespace: str
) -> dict[int, tuple[str, bool]]:
    """Return ``(text, is_numeric)`` for each non-empty cell, keyed by 1-based column number."""
    values, column = {}, 0
    for cell in row.findall(namespace + "c"):
        column = _column_number(cell.get("r", "").rstrip(string.digits)) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(
                [
                    _extract_rich_text(item, namespace)
                    for item in cell.findall(namespace + "is")
                ]
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            values[column] = (text, cell_type == "n")
    return values


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(item: Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
    return "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        ]
    )
