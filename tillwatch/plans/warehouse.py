"""Warehouse tables and the processing steps shared by all load types."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.functions.times import (
    date_array,
    day_of,
    get_days_around,
    timestamp_literal,
    is_in_dates,
)
from tillwatch.operators.cards import OPERATION_ORDER
from tillwatch.operators.history import OPEN_END, as_of
from tillwatch.operators.holders import (
    Bank,
    get_card_holders,
    duplicate_cards,
    listings_from_history,
    match_blacklist,
    prefilter_by_holders,
)
from tillwatch.operators.marks import MARKS_SCHEMA, advance_load_marks, seed_load_marks
from tillwatch.operators.report import fraud_hits, find_nightly_hits, report_rows
from tillwatch.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.operators.screening import screen_operations
from tillwatch.operators.staging import filter_delivery_days, get_delivery_days
from tillwatch.plans.facts import FactTable
from tillwatch.plans.histories import HistoryTable
from tillwatch.plans.marts import VersionedReportTable, ReportTable
from tillwatch.session import run_concurrently, prepare_session
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import Table, rebalance_by_day

log = logging.getLogger(__name__)

_HIT_COUNTERS = {
    "invalid_passport": "passport_hits",
    "expired_contract": "contract_hits",
    "city_hop": "hop_hits",
    "amount_guessing": "guessing_hits",
}


@dataclass(frozen=True)
class Delivery:
    """A batch from one feed: ``rows`` with a ``file_date`` column, and the delivery ``days``, some possibly empty.

    For transactions, only empty days need to be listed, because the others are discovered during the write.
    """

    rows: DataFrame
    days: Sequence[date] = ()

    @classmethod
    def of(cls, df: DataFrame) -> "Delivery":
        """Create a delivery from ``df``, inferring the days from its rows."""
        return cls(df, get_delivery_days(df))

    @classmethod
    def on(cls, feed: DataFrame, days: Sequence[date]) -> "Delivery":
        """Create a delivery by filtering ``feed`` to ``days``."""
        return cls(filter_delivery_days(feed, days), days)


@dataclass(frozen=True)
class Deliveries:
    """The inputs to a single load. Transactions must already be staged."""

    transactions: Delivery
    terminals: Delivery
    blacklist: Delivery


class Warehouse:
    """The warehouse tables under ``folder``, each created on first write.

    Every step overwrites whole days and is idempotent, so it can be retried after a failure.
    ``limits`` sets the rule thresholds and ``labels`` sets the rule names shown in the report. If a ``clock`` such as
    ``datetime.now`` is given, reports are timestamped with the run time instead of the midnight after the report day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: Thresholds = DEFAULT_THRESHOLDS,
        labels: Mapping[str, str] | None = None,
        clock: Callable[[], datetime] | None = None,
    ):
        prepare_session(spark)
        self.spark = spark
        self.folder = folder
        self.limits = limits
        self.labels = labels
        self.clock = clock
        self.facts = FactTable(spark, folder)
        self.terminals = HistoryTable(spark, folder, TERMINALS)
        self.blacklist = HistoryTable(spark, folder, BLACKLIST)
        self.report = ReportTable(spark, folder)
        self.issues = VersionedReportTable(spark, folder)
        self.unreadable = Table(
            spark,
            f"{folder}/unreadable_workbooks",
            "file_path string, error string, load_date date",
            "load_date",
        )
        self.marks = Table(spark, f"{folder}/load_marks", MARKS_SCHEMA)
        self.duplicate_cards = Table(
            spark, f"{folder}/duplicate_cards", "card_num string, copies bigint"
        )
        file_log_schema = (
            "file_path string, feed string, size_bytes bigint, load_date date"
        )
        self.archive = Table(
            spark, f"{folder}/archived_files", file_log_schema, "load_date"
        )
        self.streamed = Table(
            spark, f"{folder}/streamed_files", file_log_schema, "load_date"
        )
        self._screened: dict[str, list[DataFrame]] = {}

    def load(self, deliveries: Deliveries, bank: Bank | None = None) -> None:
        """Load transactions, merge both snapshot feeds and check for duplicate cards, then advance the watermarks."""
        transactions = deliveries.transactions
        terminals = deliveries.terminals
        blacklist = deliveries.blacklist
        staged_days, *_ = run_concurrently(
            self.spark,
            lambda: self.facts.load(transactions.rows, transactions.days),
            lambda: self.terminals.load(terminals.rows, terminals.days),
            lambda: self.blacklist.load(blacklist.rows, blacklist.days),
            lambda: bank and self.check_cards(bank),
        )
        self.advance_marks(
            {
                TRANSACTIONS.target: self.calendar(staged_days),
                TERMINALS.target: terminals.rows,
                BLACKLIST.target: blacklist.rows,
            }
        )

    def calendar(self, days: Sequence[date]) -> DataFrame:
        """Return a DataFrame with one ``file_date`` row per day."""
        return self.spark.range(1, numPartitions=1).select(
            F.explode(date_array(days)).alias("file_date")
        )

    def advance_marks(self, loaded: Mapping[str, DataFrame]) -> None:
        """Advance each target table's watermark to its latest ``file_date`` in ``loaded``, registering new tables."""
        self.marks.replace(
            advance_load_marks(seed_load_marks(self.marks.read(), loaded), loaded)
        )

    def check_cards(self, bank: Bank) -> None:
        """Record duplicate card numbers in the master data, since they produce duplicate rule hits."""
        self.duplicate_cards.replace(duplicate_cards(bank.cards))
        if not self.duplicate_cards.read().isEmpty():
            log.warning(
                "some card numbers repeat after trimming; see %s",
                self.duplicate_cards.path,
            )

    def record_unreadable(
        self, workbooks: DataFrame, checked_days: Sequence[date] = ()
    ) -> list[date]:
        """Record unreadable workbooks and their errors, clear other ``checked_days``, and return the failed days."""
        days = self.unreadable.replace(
            rebalance_by_day(workbooks, "load_date"), checked_days
        ).days
        if days:
            log.warning(
                "workbooks of %s cannot be read; see %s",
                ", ".join(map(str, days)),
                self.unreadable.path,
            )
        return days

    def nightly_report(self, bank: Bank, days: Sequence[date]) -> DataFrame:
        """Build each day's report as of its nightly run, reading only ``days`` and their lookback window."""
        operations, terminals, holders = self._screened_inputs(bank, days)
        delivered = operations.filter(F.col("file_date") <= max(days))
        return self._report_rows(
            find_nightly_hits(delivered, days, terminals, holders, self.limits)
        )

    def current_report(
        self, bank: Bank, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Build the report from all stored transactions, optionally limited to ``days``.

        Late-arriving transactions are reported under their event date.
        """
        hits = fraud_hits(*self._screened_inputs(bank, days), self.limits)
        return self._report_rows(
            hits.filter(is_in_dates("CAST(trans_date AS date)", days)) if days else hits
        )

    def report_days(self, bank: Bank, days: Sequence[date]) -> None:
        """Write the nightly report for each of ``days``."""
        if days:
            self.report.write(self.nightly_report(bank, days), days)

    def report_from(self, bank: Bank, first_day: date) -> None:
        """Write nightly reports for all loaded days from ``first_day`` on, since its files can affect any of them."""
        self.report_days(
            bank, [day for day in self.facts.table.days() if day >= first_day]
        )

    def restate_report(self, bank: Bank, days: Sequence[date] | None = None) -> None:
        """Recompute and overwrite the stored report, optionally limited to ``days``."""
        fingerprint = None if days else self._basis(bank)
        self.report.write(
            self.current_report(bank, days),
            days or self.report.table.days(),
            fingerprint,
        )

    def report_is_current(self, bank: Bank) -> bool:
        """Return whether the entire stored report is known to be up to date with the tables and master data."""
        fingerprint = self.report.basis()
        return fingerprint is not None and fingerprint == self._basis(bank)

    def restate_cards(self, bank: Bank, cards: DataFrame, days: Sequence[date]) -> None:
        """Incrementally restate the ``days`` affected by changes to the transactions of ``cards``.

        The report must have been up to date before those changes. Report rows identify a client rather than a card,
        so all cards of the affected clients are re-evaluated.
        """
        operations, terminals, holders = self._rule_inputs(bank, days)
        holders = materialize(
            holders.withColumn("_person", F.xxhash64("passport_num", "fio", "phone"))
        )
        affected_clients = materialize(
            holders.join(cards, "card_num", "left_semi").select("_person").distinct()
        )
        affected_holders = materialize(
            holders.join(affected_clients, "_person", "left_semi").drop("_person")
        )
        hits = fraud_hits(
            prefilter_by_holders(operations, affected_holders),
            terminals,
            affected_holders,
            self.limits,
        )
        recomputed = report_rows(
            hits.filter(is_in_dates("CAST(trans_date AS date)", days)),
            labels=self.labels,
        )
        existing = self.report.read(days).withColumn(
            "_person", F.xxhash64("passport", "fio", "phone")
        )
        report = recomputed.unionByName(
            existing.join(affected_clients, "_person", "left_anti").drop("_person")
        )
        timestamped = (
            report.withColumn("report_dt", timestamp_literal(self.clock()))
            if self.clock
            else report
        )
        self.report.write(timestamped, days, self._basis(bank))

    def tables(self) -> dict[str, Table]:
        """Return the warehouse tables, keyed by name."""
        tables = [
            self.facts.table,
            self.facts.by_business_day,
            self.report.table,
            self.issues.table,
        ]
        tables += [
            self.terminals.versions,
            self.terminals.findings,
            self.blacklist.versions,
            self.blacklist.findings,
        ]
        tables += [
            self.marks,
            self.duplicate_cards,
            self.unreadable,
            self.archive,
            self.streamed,
        ]
        return {table.path.rpartition("/")[2]: table for table in tables}

    def register_views(self) -> None:
        """Register each table's current contents as a temp view, with separate views for valid and quarantined facts.

        ``v_terminals`` and ``v_passport_blacklist`` expose the latest snapshots.
        """
        views = {name: table.read() for name, table in self.tables().items()}
        views |= {
            TRANSACTIONS.target: self.facts.read(),
            f"{TRANSACTIONS.target}_quarantine": self.facts.quarantined(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        for history in (self.terminals, self.blacklist):
            current = as_of(history.read(since=OPEN_END.date()), OPEN_END).select(
                *history.feed.columns
            )
            current.createOrReplaceTempView(f"v_{history.feed.name}")

    def daily_counts(self) -> DataFrame:
        """Return control totals for each ``day`` with data: row counts per table and hit counts per rule."""

        def tag_rows(df: DataFrame, date_col: str, counter: Column) -> DataFrame:
            return df.select(day_of(date_col).alias("day"), counter.alias("counter"))

        tables = {
            "fact_rows": (self.facts.read(), "file_date"),
            "quarantined_rows": (self.facts.quarantined(), "file_date"),
            "terminal_versions": (self.terminals.read(), "effective_from"),
            "blacklist_versions": (self.blacklist.read(), "effective_from"),
            "files_archived": (self.archive.read(), "load_date"),
            "report_rows": (self.report.table.read(), "report_day"),
        }
        tagged_dfs = [
            tag_rows(df, date_col, F.lit(name))
            for name, (df, date_col) in tables.items()
        ]
        rule_hits = tag_rows(
            self.report.table.read(), "report_day", F.col("event_type")
        )
        label_to_counter = {
            (self.labels or {}).get(rule, rule): name
            for rule, name in _HIT_COUNTERS.items()
        }
        combined = reduce(
            DataFrame.unionByName,
            tagged_dfs,
            rule_hits.replace(label_to_counter, subset="counter"),
        )
        return combined.groupBy("day").agg(
            *[
                F.count_if(F.col("counter") == name).alias(name)
                for name in (*tables, *_HIT_COUNTERS.values())
            ]
        )

    def _rule_inputs(self, bank: Bank, days: Sequence[date] | None) -> list[DataFrame]:
        """Return the transactions, terminal versions and cardholders needed to evaluate ``days``, or all days."""
        holders = match_blacklist(
            get_card_holders(bank), listings_from_history(self.blacklist.read())
        )
        if not days:
            return [self.facts.read(), self.terminals.read(), holders]
        input_days = get_days_around(days, self.limits.look_back, timedelta(0))
        return [
            self.facts.made_on(input_days),
            self.terminals.read(since=input_days[0]),
            holders,
        ]

    def _screened_inputs(
        self, bank: Bank, days: Sequence[date] | None
    ) -> list[DataFrame]:
        """Return the rule inputs. For a full report, transactions are prefiltered and cached by input fingerprint."""
        if days and not set(days).issuperset(self.facts.table.days()):
            return self._rule_inputs(bank, days)
        fingerprint = self._basis(bank)
        if fingerprint not in self._screened:
            operations, terminals, holders = self._rule_inputs(bank, None)
            holders = materialize(holders)
            candidates = screen_operations(operations, terminals, holders, self.limits)
            materialized = materialize(
                candidates.select("card_num", *OPERATION_ORDER, "file_date")
            )
            self._screened = {fingerprint: [materialized, terminals, holders]}
        return self._screened[fingerprint]

    def _basis(self, bank: Bank) -> str:
        """Return a fingerprint of everything that affects rule hits: stored tables, master data and settings."""
        tables = (self.facts.table, self.terminals.versions, self.blacklist.versions)
        json_dfs = [
            df.select(F.to_json(F.struct("*")))
            for df in (bank.cards, bank.accounts, bank.clients)
        ]
        master_data = reduce(DataFrame.union, json_dfs).toDF("line")
        checksum = master_data.agg(
            F.sum(F.xxhash64("line").cast("decimal(38,0)"))
        ).first()[0]
        return repr(
            (
                [table.last_write().folder for table in tables],
                checksum,
                self.limits,
                dict(self.labels or {}),
            )
        )

    def _report_rows(self, hits: DataFrame) -> DataFrame:
        return report_rows(hits, self.clock() if self.clock else None, self.labels)
