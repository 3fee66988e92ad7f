"""Test data builders. All names and passport, phone and card numbers are synthetic."""

import io
import random
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at, day
from tillwatch.sources.inputs import SCHEMAS

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_transaction(
    event_time,
    card="C1",
    terminal="T1",
    result="SUCCESS",
    amt="10,00",
    trans_id=None,
    delivered=None,
) -> tuple:
    """Build a transaction feed row. The delivery date defaults to the transaction date."""
    trans_id = trans_id or f"{event_time:%d%H%M%S}"
    return (
        trans_id,
        event_time,
        amt,
        card,
        "PAYMENT",
        result,
        terminal,
        delivered or event_time.date(),
    )


def make_master_data(
    *cards: str, contract_ends=None, passport_ends=None
) -> dict[str, list[tuple]]:
    """Build master data in which card ``C`` has account ``AC``, client ``KC`` and passport ``PC``."""
    return {
        "bank_cards": [(f"{card}  ", f"A{card}") for card in cards],
        "bank_accounts": [(f"A{card}", contract_ends, f"K{card}") for card in cards],
        "bank_clients": [
            (f"K{card}", "Last", "First", card, f"P{card}", passport_ends, f"+{card}")
            for card in cards
        ],
    }


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX file with ``rows_xml`` in its first tab. That tab is stored second, after a dummy sheet."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f'<workbookPr date1904="{int(date1904)}"/><sheets><sheet name="Data" sheetId="2" r:id="b"/>'
            '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            _build_rows_xml([["decoy"], ["decoy"]])
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(*rows: Sequence) -> bytes:
    """Build an XLSX file with a header and the given rows, storing all values as text."""
    return build_workbook(_build_rows_xml([["header"], *rows]))


def transaction_file(*operations: tuple) -> bytes:
    lines = [
        ";".join("" if field is None else str(field) for field in row[:7])
        for row in operations
    ]
    return "\n".join(["id;time;sum;card;kind;outcome;device", *lines]).encode()


def _build_sheet_xml(rows: str) -> str:
    return f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows}</sheetData></worksheet>'


def _build_rows_xml(rows: Sequence[Sequence]) -> str:
    def build_cell_xml(value) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with frequent ties, duplicates, conflicts, nulls and boundary values.

    The data spans a month boundary, and each feed skips a day.
    """
    rng = random.Random(seed)

    def choose_or_null(*values):
        return None if rng.random() < 0.04 else rng.choice(values)

    passports = [
        "1111 222222",
        " 1111 222222",
        "1111222222",
        "1111 222223",
        "0011 222222",
        "77",
        "",
        "5555 000000",
    ]
    delivery_days = [28, 29, 30, 31, 33, 34, 35]
    cards = [
        "C1",
        "C1",
        "C1",
        "C2",
        "C3",
        "C4",
        "C5",
        "C6",
        "C7",
        " C2",
        "c1",
        "C9",
        "",
    ]
    amounts = [
        "5",
        "9,5",
        "10.0",
        "10,00",
        "11",
        "12",
        "13",
        "9000",
        "-1",
        "",
        " 7 ",
        "1e3",
        "100000",
        "0,0005",
    ]

    transactions = []
    for burst in range(170):
        card = choose_or_null(*cards)
        hour = rng.choice([0, 0, 6, 11, 12, 18, 22, 23, 23.75])
        event_time, is_amount_guessing = (
            at(rng.randint(27, 35), hour),
            rng.random() < 0.5,
        )
        gap_seconds = rng.choice(
            [[0, 300, 300, 600], [400], [0, 1e-6, 600, 1200, 3600]]
        )
        for remaining in range(rng.randint(1, 6), 0, -1):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            outcomes = (
                ["REJECT" if remaining > 1 else "SUCCESS"]
                if is_amount_guessing
                else ["SUCCESS"] * 4 + ["REJECT", "reject"]
            )
            delivery_date = event_time.date() + timedelta(
                days=rng.choice([0] * 12 + [1, 3, -2])
            )
            row = (
                choose_or_null(
                    f"{burst:03}{remaining}", f"{burst:03}{remaining}", f"{burst % 9}"
                ),
                choose_or_null(event_time),
                choose_or_null(
                    *([f"{remaining}0,5"] if is_amount_guessing else amounts)
                ),
                card,
                choose_or_null(*["PAYMENT", "WITHDRAW"] * 20, "😀" * 200, "я" * 201),
                choose_or_null(*outcomes),
                choose_or_null("T1", "T1", "T1", "T2", "T3", "T4", "T5", "T6", "T0"),
                min(
                    map(day, delivery_days),
                    key=lambda file_date: abs(file_date - delivery_date),
                ),
            )
            transactions += [row] * rng.choice([1] * 15 + [2, 3])
    # Extreme sentinel timestamps, plus one in the Julian-to-Gregorian cutover gap.
    for event_time in (datetime.min, datetime(1582, 10, 10), datetime(3000, 1, 1)):
        transactions += [
            make_transaction(event_time, "C1", terminal, delivered=day(n))
            for terminal, n in (("T1", 28), ("T3", 35))
        ]
    transactions += [
        make_transaction(datetime.max, "C9", delivered=day(day_number))
        for day_number in (28, 35)
    ]
    rng.shuffle(transactions)

    terminal_cities = {
        "T1": "Alfa",
        "T2": "Alfa",
        "T3": "Бета",
        "T4": "😀",
        "T5": "Ｇamma",
        "T6": "alfa",
        None: "Alfa",
    }
    terminals = [
        (
            terminal_id,
            choose_or_null("POS"),
            choose_or_null(*[city] * 6, *terminal_cities.values()),
            address,
            day(day_number),
        )
        for day_number in (28, 29, 31, 32, 33, 34, 35, 36)
        for terminal_id, city in terminal_cities.items()
        for address in rng.choice(
            [["Main 1"]] * 5 + [[], [], ["Main 1"] * 2, ["Main 1", "x" * 101], [None]]
        )
    ]
    blacklist = [
        (
            choose_or_null(*map(day, (28, 30, 30, 34))),
            choose_or_null(*passports, "9999 999999"),
            day(day_number),
        )
        for day_number in (30, 31, 32, 34, 35, 36)
        for _ in range(5)
    ]
    clients = [
        (
            f"K{i}",
            "😀" * (120 + 40 * i) if i < 3 else choose_or_null("Last", " Née", ""),
            choose_or_null("First"),
            None if i == 4 else "Middle",
            choose_or_null(*passports) if i < 8 else f"P{i // 2}",
            rng.choice([None, day(30), day(35), day(65), day(66)]),
            choose_or_null("+0 1", " ", f"+0 {i}") if i < 7 else f"+0 {(i + 1) // 2} ",
        )
        for i in range(20)
    ]
    accounts = [
        (f"A{i}", rng.choice([None, day(31), day(35), day(50)]), f"K{i % 6}")
        for i in range(1, 8)
    ]
    reviews = []
    for review_id, (trans_id, event_time, *_) in enumerate(
        rng.choices(transactions, k=150)
    ):
        is_fraud = rng.choice([True, False, False, None])
        delay = timedelta(days=rng.choice([-1, 0, 2, 14, 15]))
        reviewed_at = (
            event_time if event_time and event_time.year == 2024 else at(30)
        ) + delay
        reviews.append((review_id, trans_id or "none", reviewed_at, is_fraud))
    return {
        "txn_feed": transactions,
        "terminal_feed": terminals,
        "blacklist_feed": blacklist,
        "bank_clients": clients,
        "bank_accounts": [*accounts, ("A8", day(40), "K99"), ("A9", None, None)],
        "bank_cards": [
            *[
                ("C1", "A1"),
                ("C2 ", "A2"),
                ("  C2", "A3"),
                ("C3", "A4"),
                ("C3 ", "A4"),
                ("C4", "A7"),
                (" ", "A6"),
            ],
            *[("C5", "A8"), ("C6", None), ("C6 ", "A0"), ("C7\t", "A5"), ("C'8", "A5")],
        ],
        "fraud_reviews": reviews,
        "load_marks": [
            ("dwh", "dwh_fact_transactions", None),
            ("dwh", "dwh_dim_terminals_hist", at(99)),
        ],
        "landing_files": [
            (path, at(1), b"")
            for path in (
                *(
                    "data/b/transactions_31012024.txt",
                    "data/b/terminals_31012024.xlsx",
                    "terminals_31012024.xlsx",
                ),
                *(
                    "data/passport_blacklist_31012024.xlsx",
                    "data/b/c/terminals_01022024.xlsx",
                    "data",
                    "data/b/",
                ),
                *(
                    "data/a/transactions_01022024.txt",
                    "archive/a/transactions_01022024.txt.backup",
                ),
                *(
                    "data/transactions_30022024.txt",
                    "data/_01022024.txt",
                    "data/x_01022024.a_b",
                    "data/x_01022024.",
                ),
                *(
                    "data/terminals_01022024.xlsx.backup.backup",
                    "data/terminals_01022024.backup",
                ),
                *(
                    "data/terminals_01022024.xlsx\n",
                    "data/terminals_٠١022024.xlsx",
                    "Data/terminals_01022024.xlsx",
                ),
            )
        ],
    }
