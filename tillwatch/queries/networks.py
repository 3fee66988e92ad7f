"""Graph queries over client-to-client and card-to-terminal links."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import networks
from tillwatch.analytics.communities import detect_fraud_communities
from tillwatch.sources.inputs import Inputs


def identity_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of client records linked by shared passports and phones, flagging those with a blacklist match."""
    inputs = Inputs(spark, folder)
    return networks.find_identity_rings(
        inputs.table("bank_clients"), inputs.table("blacklist_feed")
    )


def blacklist_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's nearest blacklisted client and the shortest-path distance in hops."""
    inputs = Inputs(spark, folder)
    return networks.compute_blacklist_distance(
        inputs.table("bank_clients"), inputs.table("blacklist_feed")
    )


def terminal_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Score every card and terminal by propagating risk from cards with confirmed fraud."""
    inputs = Inputs(spark, folder)
    return networks.propagate_risk(inputs.operations(), inputs.table("fraud_reviews"))


def card_fraud_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of flagged cards that repeatedly co-occur at the same terminals."""
    inputs = Inputs(spark, folder)
    return detect_fraud_communities(inputs.operations(), inputs.fraud_hits())
