"""Card behaviour analytics that supplement the four fraud rules."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import behaviour, terminals
from tillwatch.sources.inputs import Inputs


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute card velocity for each transaction over trailing 20-minute, 1-hour and 24-hour windows."""
    return behaviour.compute_card_velocity(Inputs(spark, folder).operations())


def multi_city_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose card was used in more than one city within the trailing hour."""
    inputs = Inputs(spark, folder)
    return behaviour.find_multi_city_transactions(
        inputs.operations(), inputs.terminal_history()
    )


def city_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize card movements and time gaps per city pair, to distinguish nearby cities from impossible travel."""
    inputs = Inputs(spark, folder)
    return behaviour.summarize_city_routes(
        inputs.operations(), inputs.terminal_history()
    )


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful transactions with amounts far above their card's median."""
    return behaviour.find_amount_outliers(Inputs(spark, folder).operations())


def compromised_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminals where many cards were used in the week before their first confirmed fraud."""
    inputs = Inputs(spark, folder)
    return terminals.find_compromised_terminals(
        inputs.operations(), inputs.table("fraud_reviews")
    )


def fraud_pattern_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Mine four-transaction patterns of results and amount changes, counting how often each ends in confirmed fraud."""
    inputs = Inputs(spark, folder)
    return behaviour.mine_patterns(inputs.operations(), inputs.table("fraud_reviews"))
