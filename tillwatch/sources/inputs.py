"""Reader for a directory of input tables, each stored as ``<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import BLACKLIST, TERMINALS
from tillwatch.operators.history import build_history
from tillwatch.operators.holders import Bank, get_card_holders, match_blacklist
from tillwatch.operators.report import fraud_hits
from tillwatch.operators.snapshots import resolve_conflicts
from tillwatch.operators.staging import get_delivery_days, stage_transactions
from tillwatch.session import run_concurrently, prepare_session
from tillwatch.storage.scratch import materialize

SCHEMAS = {
    "txn_feed": (
        "trans_id string, trans_date timestamp_ntz, amt string, card_num string, oper_type string, "
        "oper_result string, terminal string, file_date date"
    ),
    "terminal_feed": f"{TERMINALS.schema}, file_date date",
    "blacklist_feed": f"{BLACKLIST.schema}, file_date date",
    "bank_cards": "card_num string, account string",
    "bank_accounts": "account string, valid_to date, client string",
    "bank_clients": (
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
        "passport_valid_to date, phone string"
    ),
    "landing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "fraud_reviews": "review_id bigint, trans_id string, reviewed_at timestamp_ntz, is_fraud boolean",
    "load_marks": "schema_name string, table_name string, max_update_dt timestamp_ntz",
}


class Inputs:
    """Access to the input tables in ``folder`` and the derived views that most jobs use.

    Cardholders and terminal history are materialized on request. They are small relative to the transactions, and
    accurate size statistics let Spark decide whether to broadcast them before it shuffles the transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        prepare_session(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a raw input table listed in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def operations(self) -> DataFrame:
        """Return all rows of the transaction feed, staged with typed columns."""
        return stage_transactions(self.table("txn_feed"))

    def bank(self) -> Bank:
        """Return the bank's card, account and client master data."""
        return Bank(
            self.table("bank_cards"),
            self.table("bank_accounts"),
            self.table("bank_clients"),
        )

    def holders(self) -> DataFrame:
        """Return each card joined to its account and client."""
        return materialize(get_card_holders(self.bank()))

    def screened_holders(self) -> DataFrame:
        """Return cardholders with the date from which their passport is blacklisted, if any."""
        return materialize(
            match_blacklist(get_card_holders(self.bank()), self.table("blacklist_feed"))
        )

    def terminal_history(self) -> DataFrame:
        """Build the SCD Type 2 history from all terminal snapshots."""
        snapshots = self.table("terminal_feed")
        return materialize(
            build_history(
                resolve_conflicts(snapshots, TERMINALS),
                TERMINALS,
                get_delivery_days(snapshots),
            )
        )

    def rule_inputs(self) -> list[DataFrame]:
        """Return the inputs to the four fraud rules: transactions, terminal history and screened cardholders."""
        return run_concurrently(
            self.spark, self.operations, self.terminal_history, self.screened_holders
        )

    def fraud_hits(self) -> DataFrame:
        """Apply all four fraud rules to all days and return the hits."""
        return fraud_hits(*self.rule_inputs())
