"""End-to-end CLI tests, from backfill to the published report."""

import pytest

from tests.samples import (
    make_master_data,
    make_transaction,
    transaction_file,
    workbook,
    write_tables,
)
from tests.support import at, to_multiset, day, create_df
from tillwatch.cli import main
from tillwatch.plans.warehouse import Warehouse
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.streaming.runner import Inbox


def test_streaming_ingest_continues_from_daily_load(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        txn_feed=[make_transaction(at(1, 9))],
        **make_master_data("C1", contract_ends=day(0)),
    )
    warehouse_dir = str(tmp_path / "warehouse")
    inbox = Inbox.in_scratch(spark, SCHEMAS["txn_feed"])
    inbox.deliver(create_df(spark, "txn_feed", [make_transaction(at(2, 9))]))
    main(
        [
            "daily",
            "--warehouse",
            warehouse_dir,
            "--bank",
            tables_dir,
            "--feeds",
            tables_dir,
            "--day",
            "2024-01-01",
        ]
    )
    main(
        [
            "ingest",
            "--warehouse",
            warehouse_dir,
            "--bank",
            tables_dir,
            "--inbox",
            inbox.path,
        ]
    )
    assert to_multiset(
        Warehouse(spark, warehouse_dir).report.read().select("event_dt")
    ) == to_multiset([(at(1, 9),), (at(2, 9),)])


@pytest.mark.parametrize("job", ["landing", "ingest"])
def test_loads_branches_with_hidden_or_partition_style_names(spark, tmp_path, job):
    branches = ("_north", "region=1", ".south/_deep")
    for hour, branch in enumerate(branches):
        branch_dir = tmp_path / "landing/data" / branch
        branch_dir.mkdir(parents=True)
        (branch_dir / "transactions_01012024.txt").write_bytes(
            transaction_file(make_transaction(at(1, hour)))
        )
        (branch_dir / "terminals_01012024.xlsx").write_bytes(
            workbook([branch, "POS", "Alfa", None])
        )
        (branch_dir / "passport_blacklist_01012024.xlsx").write_bytes(workbook())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    main(
        [
            job,
            "--warehouse",
            warehouse.folder,
            "--bank",
            write_tables(tmp_path),
            "--landing",
            f"{tmp_path}/landing",
        ]
    )
    assert warehouse.facts.read().count() == 3
    assert to_multiset(warehouse.terminals.read().select("terminal_id")) == to_multiset(
        zip(branches)
    )


def test_quarantine_release_updates_report_and_reissue_is_idempotent(spark, tmp_path):
    transactions = [
        make_transaction(at(1, 9)),
        *[make_transaction(at(1, 10), amt="1 046,40")] * 2,
        make_transaction(at(1, 11), amt="ten"),
    ]
    tables_dir = write_tables(
        tmp_path, txn_feed=transactions, **make_master_data("C1", contract_ends=day(0))
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    common_args = ["--warehouse", warehouse.folder, "--bank", tables_dir]
    main(["backfill", *common_args, "--feeds", tables_dir])
    main(["reissue", *common_args, "--clock", "2024-01-02"])
    for run_date in ("2024-01-03", "2024-01-04"):
        main(["release", *common_args])
        main(["reissue", *common_args, "--clock", run_date])
    assert (warehouse.facts.read().count(), warehouse.report.read().count()) == (3, 3)
    assert to_multiset(warehouse.facts.quarantined().select("raw_amt")) == to_multiset(
        [("ten",)]
    )
    assert to_multiset(
        warehouse.issues.read().select("report_dt", "superseded")
    ) == to_multiset([(at(2), True), *[(at(3), False)] * 3])


def test_query_writes_parquet_output(spark, tmp_path, small_tables):
    main(
        [
            "query",
            "feed_batches",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_rejects_label_with_unknown_rule(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "restate",
                "--warehouse",
                "w",
                "--bank",
                "b",
                "--label",
                "speeding=Too fast",
            ]
        )
    assert "RULE=TEXT" in capsys.readouterr().err
