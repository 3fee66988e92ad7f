"""Client worklists: risk rankings, fraud cases and expiring documents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.amounts import is_successful
from tillwatch.functions.times import day_of
from tillwatch.operators.holders import Bank, get_card_holders, enrich_transactions
from tillwatch.operators.sessions import session_bucket, with_session_start
from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize


def rank_clients_by_risk(hits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` clients, ranked by distinct rules hit, then hit count, then largest successful amount."""
    # Spark also applies the rank limit before the shuffle, so each day's partition stays small.
    risk_window = Window.partitionBy("business_day").orderBy(
        F.desc("rules_broken"), F.desc("hits"), F.desc("max_amt"), "client_id"
    )
    return (
        hits.groupBy(
            day_of("trans_date").alias("business_day"),
            "client_id",
            F.col("passport_num").alias("passport"),
            "phone",
        )
        .agg(
            F.count_distinct("event_type").cast("int").alias("rules_broken"),
            F.count("*").alias("hits"),
            F.max(F.when(is_successful(), F.col("amt"))).alias("max_amt"),
        )
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= top_n)
    )


def fraud_cases(hits: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Sessionize each client's hits into one row per case, where consecutive hits are at most ``gap`` apart."""
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    bucketed_hits = materialize(
        hits.withColumns(
            {"first_at": F.col("trans_date"), "last_at": F.col("trans_date")}
        )
        .groupBy(
            "client_id", session_bucket("trans_date", gap), "card_num", "event_type"
        )
        .agg(*time_range_aggs, F.count("*").alias("hits"))
    )
    buckets = with_session_start(
        bucketed_hits.groupBy("client_id", "bucket").agg(*time_range_aggs),
        "client_id",
        gap,
    )
    cases = buckets.select(
        "client_id", "bucket", F.col("session_start").alias("opened_at")
    )
    return (
        join_lookup(bucketed_hits, cases, ["client_id", "bucket"])
        .groupBy("client_id", "opened_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("hits").alias("hits"),
            F.count_distinct("card_num").alias("card_count"),
            F.array_join(F.sort_array(F.collect_set("event_type")), ",").alias(
                "event_types"
            ),
        )
    )


def expiring_documents(
    transactions: DataFrame,
    bank: Bank,
    as_of_date: date | None,
    notice_days: int = 30,
    activity_days: int = 30,
) -> DataFrame:
    """Return passports and contracts expiring within ``notice_days``.

    Each row includes the document's transaction count over the last ``activity_days``.
    """
    as_of = F.lit(as_of_date).cast("date")

    def select_expiring(
        df: DataFrame, document_type: str, key_col: str, valid_to_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(document_type).alias("document"),
            F.col(key_col).alias("document_key"),
            "client_id",
            F.col(valid_to_col).alias("valid_to"),
            F.datediff(valid_to_col, as_of).alias("days_left"),
        ).filter(F.col("days_left").between(0, notice_days))

    contracts = bank.accounts.join(bank.clients, F.col("client") == F.col("client_id"))
    expiring = select_expiring(
        bank.clients, "passport", "client_id", "passport_valid_to"
    ).unionByName(select_expiring(contracts, "contract", "account", "valid_to"))
    recent_transactions = transactions.filter(
        F.datediff(as_of, day_of("trans_date")).between(0, activity_days - 1)
    )
    document_keys = F.create_map(
        F.lit("passport"), "client_id", F.lit("contract"), "account"
    )
    activity = (
        enrich_transactions(
            recent_transactions.groupBy("card_num").count(), get_card_holders(bank)
        )
        .select(F.explode(document_keys).alias("document", "document_key"), "count")
        .groupBy("document", "document_key")
        .agg(F.sum("count").alias("recent_operations"))
    )
    return expiring.join(activity, ["document", "document_key"], "left").fillna(
        0, ["recent_operations"]
    )
