"""Warehouse loads, from end-to-end ingestion of the landing area to single-table loads."""

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import FEEDS, TRANSACTIONS
from tillwatch.functions.amounts import total
from tillwatch.functions.times import ONE_DAY, midnight, is_in_dates, is_within_interval
from tillwatch.operators import marks, staging
from tillwatch.plans.compaction import (
    compute_business_day_totals,
    compact_by_business_day,
)
from tillwatch.plans.facts import Correction
from tillwatch.plans.landing_run import find_load_batch, ingest_batch, run_landing
from tillwatch.plans.loads import (
    FeedTables,
    backfill,
    reissue_reports,
    release_quarantine,
    run_day,
)
from tillwatch.plans.upserts import CurrentTransactions
from tillwatch.plans.warehouse import Warehouse
from tillwatch.queries.common import (
    feed_files,
    landing_folder,
    latest_delivery,
    new_warehouse,
    with_effective_to_as_string,
)
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.landing import LandingTable
from tillwatch.storage.scratch import materialize, new_scratch_path


def landing_folder_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load every complete pending day from the landing folder into a new warehouse, and return its fraud report."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    run_landing(landing_folder(inputs), warehouse, inputs.bank())
    return warehouse.report.read()


def landing_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: partially load the last day, rerun twice, and return the daily control totals."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    landing = landing_folder(inputs)
    if batch := find_load_batch(landing, warehouse):
        *earlier_days, latest_day = batch.days
        ingest_batch(replace(batch, days=earlier_days), warehouse, inputs.bank())
        warehouse.facts.load(
            staging.filter_delivery_days(batch.transactions, [latest_day]), [latest_day]
        )
    run_landing(landing, warehouse, inputs.bank())
    run_landing(landing, warehouse, inputs.bank())
    return _get_landing_totals(warehouse)


def landing_late_files(
    spark: SparkSession, folder: str, grace_period: timedelta = timedelta(hours=30)
) -> DataFrame:
    """Load without the files that arrived more than ``grace_period`` after the start of their day, then rerun with them.

    Returns the control totals for each loaded day after each run.
    """
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    files = feed_files(inputs, FEEDS)
    late_files = files.packed.select("file_path").limit(0)
    if batch := find_load_batch(files, new_warehouse(spark)):
        batch_files = batch.files.filter(is_in_dates("load_date", batch.days)).join(
            files.packed, "file_path"
        )
        late_files = materialize(
            batch_files.filter(
                ~is_within_interval(
                    midnight("load_date"), F.col("modified_at"), grace_period
                )
            ).select("file_path")
        )
    landing, run_totals = None, []
    for run_no, join_type in enumerate(("left_anti", "left_semi"), 1):
        landing = LandingTable(
            files.packed.join(late_files, "file_path", join_type)
        ).unpack(landing)
        run_landing(landing, warehouse, inputs.bank())
        run_totals.append(
            _get_landing_totals(warehouse).select(F.lit(run_no).alias("run_no"), "*")
        )
    return DataFrame.unionByName(*run_totals)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job for the latest day on a warehouse preloaded with all earlier days, and return its report."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    feeds = FeedTables.of(inputs)
    if latest_day := latest_delivery(feeds.transactions):
        warehouse.load(feeds.deliveries(F.col("file_date") < latest_day), inputs.bank())
        run_day(warehouse, feeds, inputs.bank(), latest_day)
    return warehouse.report.read([latest_day])


def warehouse_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the whole warehouse and its fraud report in one job, and return the daily control totals."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    backfill(warehouse, FeedTables.of(inputs), inputs.bank())
    return _get_backfill_totals(warehouse)


def quarantine_release(
    spark: SparkSession,
    folder: str,
    correction: Correction = staging.without_thousands_separators,
) -> DataFrame:
    """Backfill, release the quarantined rows that ``correction`` fixes, and return the daily control and release totals."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    backfill(warehouse, FeedTables.of(inputs), inputs.bank())
    released_totals = (
        release_quarantine(warehouse, inputs.bank(), correction)
        .groupBy(F.col("file_date").alias("business_day"))
        .agg(F.count("*").alias("released_rows"), total("amt").alias("released_amt"))
    )
    return (
        _get_backfill_totals(warehouse)
        .join(released_totals, "business_day", "left")
        .fillna(0)
    )


def report_reissue(
    spark: SparkSession,
    folder: str,
    nightly_time: time = time(3, 30),
    reissue_time: time = time(12),
) -> DataFrame:
    """Issue each day's report the following night, reissue those changed by late-arriving rows, and return all versions."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    warehouse.load(FeedTables.of(inputs).deliveries(), inputs.bank())
    if days := warehouse.facts.table.days():
        issue_timestamps = {
            day: datetime.combine(day + ONE_DAY, nightly_time) for day in days
        }
        warehouse.issues.issue(
            warehouse.nightly_report(inputs.bank(), days), issue_timestamps
        )
        reissue_reports(
            warehouse, inputs.bank(), datetime.combine(days[-1] + ONE_DAY, reissue_time)
        )
    return warehouse.issues.read()


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction feed with parsed amounts, a load timestamp and each row's validation error, if any."""
    return (
        Inputs(spark, folder)
        .operations()
        .select(*TRANSACTIONS.columns, "raw_amt", "update_dt", "problem")
    )


def latest_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operations made on the latest delivery date, regardless of which delivery contained them."""
    operations = (
        Inputs(spark, folder).operations().select(*TRANSACTIONS.columns, "file_date")
    )
    latest_day = latest_delivery(operations)
    return (
        staging.filter_business_day(operations, latest_day)
        if latest_day
        else operations
    )


def transactions_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries into the fact table, reload the latest one, and return the table."""
    staged = Inputs(spark, folder).operations()
    facts = new_warehouse(spark).facts
    days_to_reload = facts.load(staged)[-1:]
    facts.load(staging.filter_delivery_days(staged, days_to_reload), days_to_reload)
    return with_effective_to_as_string(facts.read().drop("file_date"))


def transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load one current row per transaction ID for the earlier days, upsert the latest day, and return the table."""
    staged = Inputs(spark, folder).operations()
    current_transactions = CurrentTransactions(
        spark, new_scratch_path(spark, "warehouse")
    )
    days = staging.get_delivery_days(staged)
    current_transactions.merge(staged, days[:-1])
    current_transactions.merge(staged, days[-1:])
    return current_transactions.read()


def fact_day_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, compact it by business day, and return the compacted table's totals."""
    facts = new_warehouse(spark).facts
    facts.load(Inputs(spark, folder).operations())
    compact_by_business_day(facts)
    return compute_business_day_totals(facts.by_business_day.read())


def seeded_load_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load watermarks, adding a never-loaded sentinel for each target table that has none."""
    return marks.seed_load_marks(
        Inputs(spark, folder).table("load_marks"), [feed.target for feed in FEEDS]
    )


def load_marks_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the input watermarks, advance those of the three targets to their latest deliveries, and return the table."""
    inputs = Inputs(spark, folder)
    warehouse = new_warehouse(spark)
    warehouse.marks.replace(inputs.table("load_marks"))
    warehouse.advance_marks(FeedTables.of(inputs).by_target())
    return warehouse.marks.read()


def load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pending feed days and rows for each target table, based on its load watermark."""
    inputs = Inputs(spark, folder)
    return marks.compute_load_backlog(
        inputs.table("load_marks"), FeedTables.of(inputs).by_target()
    )


def _get_landing_totals(warehouse: Warehouse) -> DataFrame:
    count_columns = (
        "fact_rows",
        "terminal_versions",
        "blacklist_versions",
        "report_rows",
        "files_archived",
    )
    return warehouse.daily_counts().select(
        F.col("day").alias("load_date"), *count_columns
    )


def _get_backfill_totals(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.daily_counts()
        .withColumnRenamed("day", "business_day")
        .drop("files_archived", "report_rows")
    )
