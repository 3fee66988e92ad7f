"""Reports on fraud rule hits, used for rule tuning and investigations."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import clients, monitoring, terminals
from tillwatch.analytics.throttle import throttle_alerts
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.report import fraud_hits
from tillwatch.operators.rules import evaluate_rules
from tillwatch.queries.common import latest_delivery
from tillwatch.sources.inputs import Inputs


def fraud_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each rule by day: hits, affected and newly affected clients, and a rolling seven-day hit count."""
    inputs = Inputs(spark, folder)
    return monitoring.build_daily_summary(inputs.fraud_hits(), inputs.operations())


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the four rules fire alone, together or not at all."""
    return monitoring.rule_overlap(evaluate_rules(*Inputs(spark, folder).rule_inputs()))


def fraud_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fraud hit amounts by rule, city and terminal type, with subtotals."""
    return monitoring.build_exposure_rollup(Inputs(spark, folder).fraud_hits())


def rule_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts that the two time-based rules would raise under alternative thresholds."""
    inputs = Inputs(spark, folder)
    return monitoring.sweep_thresholds(inputs.operations(), inputs.terminal_history())


def rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rule's precision and recall against the analysts' verdicts."""
    inputs = Inputs(spark, folder)
    return monitoring.rule_precision(
        inputs.fraud_hits(), inputs.operations(), inputs.table("fraud_reviews")
    )


def client_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-risk clients for each day."""
    return clients.rank_clients_by_risk(Inputs(spark, folder).fraud_hits()).select(
        "business_day",
        "risk_rank",
        "client_id",
        "passport",
        "phone",
        "rules_broken",
        "hits",
        "max_amt",
    )


def terminal_fraud_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's top 10 terminals by fraud hits, with their operation counts and hit rates."""
    operations, terminal_history, cardholders = Inputs(spark, folder).rule_inputs()
    hits = fraud_hits(operations, terminal_history, cardholders)
    return terminals.find_fraud_hotspots(
        hits, locate_transactions(operations, terminal_history)
    ).select(
        "terminal_city",
        "city_rank",
        "terminal",
        "hits",
        "card_count",
        "operations",
        "hit_rate",
    )


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's fraud hits into cases."""
    return clients.fraud_cases(Inputs(spark, folder).fraud_hits())


def alert_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Return phone alerts for fraud hits, throttled to at most one per client every six hours."""
    return throttle_alerts(Inputs(spark, folder).fraud_hits())


def expiring_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List passports and contracts that expire within 30 days of the latest delivery, with their recent activity."""
    inputs = Inputs(spark, folder)
    operations = inputs.operations()
    return clients.expiring_documents(
        operations, inputs.bank(), latest_delivery(operations)
    )
