"""Definitions of the three daily feeds: file names, schemas, length limits and target tables."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Feed:
    """A feed delivered as ``<name>_DDMMYYYY.<extension>``, whose columns map to ``fields`` by position."""

    name: str
    extension: str
    target: str
    max_length: int
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, data_type in self.fields if data_type == "string"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in self.fields)


@dataclass(frozen=True)
class SnapshotFeed(Feed):
    """A feed delivered as full snapshots and stored as SCD Type 2 history.

    ``on_conflict`` selects the row to keep when a snapshot has duplicate keys with different values.
    In both modes, non-null values take precedence over nulls.
    """

    key: str
    on_conflict: Literal["greatest", "least"]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]


TRANSACTIONS = Feed(
    name="transactions",
    extension="txt",
    target="dwh_fact_transactions",
    max_length=200,
    fields=(
        ("trans_id", "string"),
        ("trans_date", "timestamp_ntz"),
        ("amt", "decimal(8,3)"),
        ("card_num", "string"),
        ("oper_type", "string"),
        ("oper_result", "string"),
        ("terminal", "string"),
    ),
)

TERMINALS = SnapshotFeed(
    name="terminals",
    extension="xlsx",
    target="dwh_dim_terminals_hist",
    max_length=100,
    fields=(
        ("terminal_id", "string"),
        ("terminal_type", "string"),
        ("terminal_city", "string"),
        ("terminal_address", "string"),
    ),
    key="terminal_id",
    on_conflict="greatest",
)

BLACKLIST = SnapshotFeed(
    name="passport_blacklist",
    extension="xlsx",
    target="dwh_fact_passport_blacklist",
    max_length=200,
    fields=(("entry_dt", "date"), ("passport_num", "string")),
    key="passport_num",
    on_conflict="least",
)

FEEDS = (TRANSACTIONS, TERMINALS, BLACKLIST)
