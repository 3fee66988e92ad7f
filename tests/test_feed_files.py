"""Tests for reading feed files from a landing folder or landing table. The corrupt files are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_readers import read_feed_files, parse_sheet_rows, parse_csv_rows
from tests.samples import make_transaction, transaction_file, workbook, build_workbook
from tests.support import at, to_multiset, day, create_df
from tillwatch.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from tillwatch.operators.staging import stage_transactions
from tillwatch.queries import files, files_sql
from tillwatch.session import ARROW_BATCH_BYTES_SETTING
from tillwatch.sources import file_tasks
from tillwatch.sources.catalog import build_feed_catalog, get_feed_files
from tillwatch.sources.landing import LandingFolder, LandingTable
from tillwatch.sources.validation import reconcile_archive, stage_feed, validate_files
from tillwatch.sources.xlsx import decode_workbooks

BRANCH = "data/Север 1+2%"
LOADABLE_FILES_SQL = f"FROM ({files_sql.FEED_CATALOG}) WHERE loadable"


@pytest.fixture(params=["folder", "table"])
def land(request, spark):
    def create_landing(contents: dict[str, bytes], branch: str = BRANCH):
        rows = [(f"{branch}/{name}", content) for name, content in contents.items()]
        table = LandingTable(
            create_df(spark, "file_path string, file_bytes binary", rows)
        )
        return table.unpack() if request.param == "folder" else table

    return create_landing


def stage_landing_feed(landing, feed):
    return stage_feed(
        landing, get_feed_files(build_feed_catalog(landing.listing()), feed), feed
    )


def test_parses_and_validates_transaction_lines(land):
    noon, nulls = "2024-01-01 12:00:00", (None,) * 7
    expected_by_line = {
        f"007;{noon};1046,40; C1 ;PAY;OK;T1": (
            "007",
            at(1, 12),
            Decimal("1046.4"),
            " C1 ",
            "PAY",
            "OK",
            "T1",
            None,
        ),
        '"1";;"";C"1;"PAY; ""QR""";;"T1"\r': (
            "1",
            None,
            None,
            'C"1',
            'PAY; "QR"',
            None,
            "T1",
            None,
        ),
        ";;;;;;": (*nulls, None),
        "2;2024-02-30 12:00:00;abc;;;;": ("2", *nulls[1:], "bad_time"),
        "3;2024-01-01T12:00:00;;;;;": ("3", *nulls[1:], "bad_time"),
        "4;;1e3;;;;": ("4", *nulls[1:], "bad_amount"),
        f"5;;;;;;{'я' * 201}": ("5", *nulls[2:], "я" * 201, "too_long"),
        "6;;;;;;a\rb\udcff": ("6", *nulls[2:], "a\rb\N{REPLACEMENT CHARACTER}", None),
        "h;e;a;d;e;r;s": ("h", None, None, "d", "e", "r", "s", "bad_time"),
        **dict.fromkeys(
            ["7;short", "8;;;;;;;long", '9;;;"open;;;', '10;;;"a"b;;;', " "],
            (*nulls, "bad_shape"),
        ),
    }
    text = "\N{BYTE ORDER MARK}\r\n\nh;e;a;d;e;r;s\n" + "\n\n".join(expected_by_line)
    landing = land({"transactions_01012024.txt": text.encode(errors="surrogateescape")})
    staged_df = stage_landing_feed(landing, TRANSACTIONS).select(
        "file_path", "file_date", *TRANSACTIONS.columns, "problem"
    )
    assert to_multiset(staged_df) == to_multiset(
        (f"{BRANCH}/transactions_01012024.txt", day(1), *row)
        for row in expected_by_line.values()
    )


@pytest.mark.parametrize("block_bytes", [11, 4096])
def test_large_file_is_split_across_partitions(spark, block_bytes):
    text = "\n" * 5000 + "\n".join(["header", *(f"{i};;;;;;" for i in range(2000))])
    files_df = create_df(
        spark,
        "file_path string, file_bytes binary",
        [("data/transactions_01012024.txt", text.encode())],
    )
    table = LandingTable(files_df, block_bytes)
    table_df, folder_df = (
        stage_landing_feed(landing, TRANSACTIONS) for landing in (table, table.unpack())
    )
    for df in (table_df, folder_df):
        assert to_multiset(df.select("trans_id", "problem")) == to_multiset(
            (str(i), None) for i in range(2000)
        )
    assert folder_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_parses_workbook_cells(land):
    shared_strings_xml = (
        "<si><t>head</t></si><si><t xml:space='preserve'> 007 </t></si><si><t/></si>"
        "<si><r><t>Но</t></r><r><rPr><b/></rPr><t>вый</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="1"><c r="A1" s="1"/></row><row r="2"><c r="A2" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="C4" t="s"><v>3</v></c><c r="AA4"><v>9</v></c></row>'
        '<row r="5"><c r="B5" t="s"><v>2</v></c></row>'
        '<row><c><v>12</v></c><c t="str"><f>A1</f><v>POS</v></c>'
        f'<c r="D6" t="inlineStr"><is><t>{"д" * 101}</t></is></c></row>'
    )
    staged_df = stage_landing_feed(
        land(
            {"terminals_01012024.xlsx": build_workbook(sheet_xml, shared_strings_xml)}
        ),
        TERMINALS,
    )
    assert to_multiset(
        staged_df.select("row_no", *TERMINALS.columns, "problem")
    ) == to_multiset(
        [
            (4, " 007 ", None, "Новый", None, None),
            (6, "12", "POS", None, "д" * 101, "too_long"),
        ]
    )


def test_parses_workbook_dates(land):
    def build_serial_date_rows(*serials: str) -> str:
        return "".join(
            f"<row><c><v>{serial}</v></c><c><v>{serial}</v></c></row>"
            for serial in ("0", *serials)
        )

    landing = land(
        {
            "passport_blacklist_01012024.xlsx": build_workbook(
                build_serial_date_rows("45292.99", "1E9", "1E99", "NaN")
            ),
            "passport_blacklist_02012024.xlsx": build_workbook(
                build_serial_date_rows("1"), date1904=True
            ),
            "passport_blacklist_03012024.xlsx": workbook(
                ["2024-01-05", "a"], ["45292", "b"], [None, " c "]
            ),
        }
    )
    valid_rows = [
        (day(1), "45292.99"),
        (date(1904, 1, 2), "1"),
        (day(5), "a"),
        (None, " c "),
    ]
    assert to_multiset(
        stage_landing_feed(landing, BLACKLIST).select(*BLACKLIST.columns, "problem")
    ) == to_multiset(
        [
            *((*row, None) for row in valid_rows),
            *((None, text, "bad_date") for text in ("1E9", "1E99", "NaN", "b")),
        ]
    )


def test_file_validation_verdicts(land):
    valid_xlsx = workbook(["T1", "POS", "Alfa", "Main 1"])
    corrupt_last_row_xlsx = build_workbook(
        "<row><c><v>1</v></c></row>" * 3 + '<row><c t="s"><v>5</v></c></row>'
    )
    cases = {
        "notes.txt": (b"", "bad_name", None, None),
        "terminals_01012024.xlsx.backup": (valid_xlsx, "bad_name", None, None),
        "fees_01012024.txt": (b"", "unknown_feed", None, None),
        "terminals_01012024.xls": (valid_xlsx, "unsupported_format", None, None),
        "terminals_02012024.xlsx": (valid_xlsx[:300], "unreadable", None, None),
        "terminals_03012024.xlsx": (b"", "unreadable", None, None),
        "terminals_04012024.xlsx": (corrupt_last_row_xlsx, "unreadable", None, None),
        "terminals_05012024.xlsx": (build_workbook("<row>"), "unreadable", None, None),
        "terminals_06012024.xlsx": (valid_xlsx, "ok", 1, 0),
        "passport_blacklist_01012024.xlsx": (workbook(), "empty", 0, 0),
        "transactions_01012024.txt": (b"", "empty", 0, 0),
        "transactions_02012024.txt": (b"header\n;;;;;;\nshort", "bad_rows", 2, 1),
    }
    validation_df = validate_files(
        land({name: case[0] for name, case in cases.items()})
    )
    assert to_multiset(validation_df) == to_multiset(
        (f"{BRANCH}/{name}", *case[1:]) for name, case in cases.items()
    )


def test_reconciles_archive_with_loaded_rows(spark, land):
    duplicated_in_load = make_transaction(at(1, 9), amt="")
    duplicated_in_archive = make_transaction(at(1, 10))
    unarchived = make_transaction(at(2))
    backups = {
        "transactions_01012024.txt.backup": transaction_file(
            duplicated_in_load, duplicated_in_archive, duplicated_in_archive
        ),
        "terminals_01012024.xlsx.backup": b"",
    }
    loaded_by_feed = {
        TRANSACTIONS: stage_transactions(
            create_df(
                spark,
                "txn_feed",
                [
                    duplicated_in_load,
                    duplicated_in_load,
                    duplicated_in_archive,
                    unarchived,
                ],
            )
        ),
        TERMINALS: create_df(
            spark, "terminal_feed", [("T1", "POS", "Alfa", None, day(1))]
        ),
    }
    assert to_multiset(
        reconcile_archive(land(backups, "archive/main"), loaded_by_feed)
    ) == to_multiset(
        [("transactions", day(1), 1, 3, 3, 1, 1), ("terminals", day(1), 1, 0, 1, 0, 1)]
    )


def test_sample_archive_matches_feed_tables(spark, medium_tables):
    stats_by_feed = {
        row.feed: row
        for row in files.archive_reconciliation(spark, medium_tables).collect()
    }
    assert len(stats_by_feed) == 3 and all(
        row.archived_rows == row.loaded_rows > 0 for row in stats_by_feed.values()
    )
    assert (
        stats_by_feed["transactions"].only_archived
        == stats_by_feed["terminals"].only_archived
        == 0
    )


def test_rejects_unsupported_feed_format(land):
    with pytest.raises(ValueError, match="no reader"):
        stage_landing_feed(
            land({}), Feed("fees", "csv", "dwh_fact_fees", 200, (("fee", "string"),))
        )


def test_unpack_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="out of the landing folder"):
        LandingTable(
            create_df(
                spark, "file_path string, file_bytes binary", [("data/../../x", b"")]
            )
        ).unpack()


def test_sample_transaction_files_match_reference_parser(spark, medium_tables):
    expected = [
        (path, *([fields[0], *fields[3:]] if len(fields) == 7 else [None] * 5))
        for path, _, content in read_feed_files(
            medium_tables, LOADABLE_FILES_SQL, "transactions"
        )
        for fields in parse_csv_rows(content)
    ]
    actual_df = files.read_transaction_files(spark, medium_tables).select(
        "file_path", *TRANSACTIONS.text_columns
    )
    assert expected and to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("read", "feed", "layout"),
    [
        (files.read_terminal_workbooks, TERMINALS, ["ABCD"]),
        (files.read_blacklist_workbooks, BLACKLIST, ["AB", "A"]),
    ],
    ids=["terminals", "blacklist"],
)
def test_sample_workbooks_match_reference_parser(spark, data_root, read, feed, layout):
    tables_dir = str(data_root / "sf0.1")
    expected = [
        (path, *row)
        for path, _, content in read_feed_files(
            tables_dir, LOADABLE_FILES_SQL, feed.name
        )
        for row in parse_sheet_rows(content, *layout)
    ]
    assert expected and to_multiset(
        read(spark, tables_dir).select("file_path", "row_no", *feed.columns)
    ) == to_multiset(expected)


def test_sample_file_validation_reports_row_counts_and_unreadable_files(
    spark, medium_tables
):
    validation_by_path = {
        row.file_path: row
        for row in files.feed_file_validation(spark, medium_tables).collect()
    }
    for path, _, content in read_feed_files(
        medium_tables, LOADABLE_FILES_SQL, "transactions"
    ):
        assert validation_by_path[path].data_rows == len(parse_csv_rows(content))
    unreadable_paths = {
        row.file_path
        for row in files.unreadable_workbooks(spark, medium_tables).collect()
    }
    assert unreadable_paths and unreadable_paths == {
        path for path, row in validation_by_path.items() if row.verdict == "unreadable"
    }


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_workbook_decoder_handles_single_byte_corruption(data):
    content = bytearray(workbook(["T1", "POS"], ["T2", "ATM"]))
    content[data.draw(st.integers(0, len(content) - 1))] ^= data.draw(
        st.integers(1, 255)
    )
    batch = pa.record_batch(
        {"file_path": ["any"], "load_date": [day(1)], "file_bytes": [bytes(content)]}
    )
    rows = pa.Table.from_batches(decode_workbooks([batch], width=1)).to_pylist()
    assert [row["cells"] for row in rows] in ([["T1"], ["T2"]], [None])


def test_unpack_reassembles_files_from_bounded_blocks(spark, tmp_path, monkeypatch):
    write_files = file_tasks.write_files

    def write_with_size_check(batches, location):
        batches = list(batches)
        if any(
            len(block.as_py()) > 16
            for batch in batches
            for block in batch["file_bytes"]
        ):
            raise ValueError("a task was handed more than a block")
        return write_files(
            [batch.slice(i, 1) for batch in batches for i in range(len(batch))],
            location,
        )

    monkeypatch.setattr(file_tasks, "write_files", write_with_size_check)
    contents = {
        f"{BRANCH}/{size}.bin": bytes(range(255, 255 - size, -1))
        for size in (0, 1, 16, 17, 32, 250)
    }
    files_df = create_df(
        spark, "file_path string, file_bytes binary", contents.items()
    ).coalesce(2)
    LandingTable(files_df, block_bytes=16).unpack(LandingFolder(spark, str(tmp_path)))
    assert {path: (tmp_path / path).read_bytes() for path in contents} == contents


@pytest.mark.parametrize("own_limit", [None, "32MB"])
def test_unpack_limits_arrow_batch_size_for_small_files(
    spark, tmp_path, monkeypatch, own_limit
):
    write_files = file_tasks.write_files
    session = spark.newSession()

    def write_with_size_check(batches, location):
        batches = list(batches)
        if any(batch["file_bytes"].nbytes > 2 * 4096 for batch in batches):
            raise ValueError("a task was handed more than two blocks at once")
        return write_files(batches, location)

    monkeypatch.setattr(file_tasks, "write_files", write_with_size_check)
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_SETTING, own_limit)
    contents = {f"{BRANCH}/{i}.bin": bytes([i]) * 1000 for i in range(100)}
    files_df = create_df(
        session, "file_path string, file_bytes binary", contents.items()
    ).coalesce(1)
    LandingTable(files_df, block_bytes=4096).unpack(
        LandingFolder(session, str(tmp_path))
    )
    assert {path: (tmp_path / path).read_bytes() for path in contents} == contents
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING, None) == own_limit


def test_unpacked_workbook_is_read_and_decoded_in_single_map_in_arrow(spark, capsys):
    path = f"{BRANCH}/terminals_01012024.xlsx"
    content = workbook(["T1", "POS", "City", "Street"])
    landing = LandingTable(
        create_df(spark, "file_path string, file_bytes binary", [(path, content)])
    ).unpack()
    listing_df = create_df(
        spark,
        "file_path string, load_date date, size_bytes bigint",
        [(path, day(1), len(content))],
    )
    staged_df = stage_feed(landing, listing_df, TERMINALS)
    staged_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert to_multiset(staged_df.select(*TERMINALS.columns)) == to_multiset(
        [("T1", "POS", "City", "Street")]
    )
