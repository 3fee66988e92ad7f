"""Read XLSX feeds. Workbooks are not splittable, so reads are parallelized by file."""

from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.feeds import Feed
from tillwatch.functions.text import any_longer_than, any_of
from tillwatch.functions.times import parse_date
from tillwatch.sources import xlsx
from tillwatch.sources.landing import Landing

# Epochs (serial day 0) of Excel's two date systems.
_EXCEL_EPOCH_1900 = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_xlsx_feed(landing: Landing, files: DataFrame, feed: Feed) -> DataFrame:
    """Read the data rows of each file's first sheet, mapping cells to the feed's columns by position.

    Rows include ``file_path``, ``load_date``, the sheet's ``row_no`` and a ``problem``: ``bad_date``,
    ``too_long`` or null. An unreadable workbook produces one row with an ``error`` instead, so a single pass
    serves both :func:`filter_data_rows` and :func:`unreadable_workbooks`.
    """
    decode = partial(xlsx.decode_workbooks, width=len(feed.columns))
    raw_df = landing.contents(files, feed, decode, from_arrow_schema(xlsx.SHEET_ROWS))

    typed_columns, bad_date_conditions = {}, []
    for position, (name, data_type) in enumerate(feed.fields):
        cell = F.col("cells")[position]
        if data_type == "date":
            typed_columns[name] = _parse_cell_date(cell, F.col("numeric")[position])
            bad_date_conditions.append(cell.isNotNull() & F.col(name).isNull())
        else:
            typed_columns[name] = cell.cast(data_type)
    too_long = any_longer_than(feed.text_columns, feed.max_length)
    problem = F.when(any_of(bad_date_conditions), "bad_date").when(too_long, "too_long")
    return raw_df.withColumns(typed_columns).select(
        "file_path",
        "row_no",
        "load_date",
        *feed.columns,
        problem.alias("problem"),
        "error"
    )


def filter_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of :func:`read_xlsx_feed`, dropping file-level errors."""
    return parsed_df.where(F.col("error").isNull()).drop("error")


def unreadable_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the files that :func:`read_xlsx_feed` could not read, each with its ``error``."""
    return parsed_df.where(F.col("error").isNotNull()).select(
        "file_path", "load_date", "error"
    )


def _parse_cell_date(cell: Column, is_numeric: Column) -> Column:
    """Parse a date from text or an Excel serial number, discarding the fractional time of day."""
    epoch = F.when(F.col("date1904"), _EXCEL_EPOCH_1904).otherwise(_EXCEL_EPOCH_1900)
    serial_days = F.nanvl(cell.try_cast("double"), F.lit(None)).try_cast("int")
    in_range = serial_days.between(
        F.datediff(F.lit("0001-01-01"), epoch), F.datediff(F.lit("9999-12-31"), epoch)
    )
    return F.when(
        is_numeric, F.when(in_range, F.date_add(epoch, serial_days))
    ).otherwise(parse_date(cell))
