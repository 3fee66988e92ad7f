"""Parser for semicolon-delimited feed files.

Lines are split with Spark expressions because the CSV reader silently pads short lines, truncates long ones
and repairs invalid quoting. A load must account for every malformed line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS, Feed
from tillwatch.functions.columns import with_columns_evaluated_once
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators.staging import stage_transactions

# Matches a field and its trailing semicolon. A field is quoted (inner quotes doubled) or does not start with a quote.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^;]*+);'


def read_delimited_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each landing file ``line`` and map its fields by position to the feed's columns, as strings.

    Empty fields become null. If a line has the wrong number of fields, all feed columns are null and
    ``well_formed`` is false.
    """
    with_fields = with_columns_evaluated_once(
        lines, fields=_split_fields(F.col("line"))
    )
    is_well_formed = F.array_size("fields").eqNullSafe(len(feed.columns))
    column_exprs = {
        name: F.when(is_well_formed, _unquote_field(F.get("fields", index)))
        for index, name in enumerate(feed.columns)
    }
    return with_columns_evaluated_once(
        with_fields, well_formed=is_well_formed, **column_exprs
    ).drop("fields")


def stage_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse transaction file lines into staged rows, adding the ``problem`` codes ``bad_shape`` and ``bad_time``."""
    parsed = read_delimited_feed(lines, TRANSACTIONS).withColumnRenamed(
        "trans_date", "raw_time"
    )
    with_timestamp = with_columns_evaluated_once(
        parsed, trans_date=parse_timestamp(F.col("raw_time"))
    )
    problem = (
        F.when(~F.col("well_formed"), "bad_shape")
        .when(F.col("raw_time").isNotNull() & F.col("trans_date").isNull(), "bad_time")
        .otherwise(F.col("problem"))
    )
    staged = stage_transactions(
        with_timestamp.withColumn("file_date", F.col("load_date"))
    )
    return staged.withColumn("problem", problem).drop("well_formed", "raw_time")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    terminated_line = F.concat(line, F.lit(";"))
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
