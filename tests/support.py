"""Helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def at(
    number: int, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    return datetime(2023, 12, 31) + timedelta(
        days=number, hours=hours, minutes=minutes, seconds=seconds
    )


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to nine significant digits."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in result
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
