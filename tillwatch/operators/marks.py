"""Load marks: high-water marks recording the latest load into each target table."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import timestamp_literal, midnight

MARKS_SCHEMA = "schema_name string, table_name string, max_update_dt timestamp_ntz"
WAREHOUSE_SCHEMA_NAME = "dwh"

# Sentinel load mark for a table that has never been loaded.
NEVER_LOADED = date(1900, 1, 1)

_MARK_KEY_COLUMNS = ["schema_name", "table_name"]


def seed_load_marks(
    marks: DataFrame, tables: Iterable[str], schema: str = WAREHOUSE_SCHEMA_NAME
) -> DataFrame:
    """Add a ``NEVER_LOADED`` mark for each table that has no load mark yet."""
    table_names = F.explode(F.lit(list(tables)).cast("array<string>"))
    initial_marks = marks.sparkSession.range(1, numPartitions=1).select(
        *_load_mark_columns(schema, table_names, timestamp_literal(NEVER_LOADED))
    )
    return marks.unionByName(initial_marks.join(marks, _MARK_KEY_COLUMNS, "left_anti"))


def advance_load_marks(
    marks: DataFrame,
    loaded_by_table: Mapping[str, DataFrame],
    schema: str = WAREHOUSE_SCHEMA_NAME,
) -> DataFrame:
    """Advance each table's load mark to the latest ``file_date`` loaded into it. Marks never decrease."""
    for table, df in loaded_by_table.items():
        marks = marks.unionByName(
            df.select(
                *_load_mark_columns(schema, F.lit(table), midnight(F.max("file_date")))
            )
        )
    return marks.groupBy(*_MARK_KEY_COLUMNS).agg(
        F.max("max_update_dt").alias("max_update_dt")
    )


def compute_load_backlog(
    marks: DataFrame,
    feeds: Mapping[str, DataFrame],
    schema: str = WAREHOUSE_SCHEMA_NAME,
) -> DataFrame:
    """Return each target table's load mark, its feed's ``latest_delivery``, and the pending day and row counts."""
    deliveries = reduce(
        DataFrame.unionByName,
        [
            df.groupBy(F.lit(table).alias("table_name"), "file_date").count()
            for table, df in feeds.items()
        ],
    )
    is_pending = midnight("file_date") > F.coalesce(
        "max_update_dt", timestamp_literal(NEVER_LOADED)
    )
    return (
        seed_load_marks(marks, feeds, schema)
        .filter(
            (F.col("schema_name") == schema) & F.col("table_name").isin(list(feeds))
        )
        .join(deliveries, "table_name", "left")
        .groupBy("table_name", "max_update_dt")
        .agg(
            F.max("file_date").alias("latest_delivery"),
            F.count_if(is_pending).alias("waiting_days"),
            F.sum(F.when(is_pending, F.col("count")).otherwise(0)).alias(
                "waiting_rows"
            ),
        )
    )


def _load_mark_columns(schema: str, table: Column, timestamp: Column) -> list[Column]:
    return [
        F.lit(schema).alias("schema_name"),
        table.alias("table_name"),
        timestamp.alias("max_update_dt"),
    ]
