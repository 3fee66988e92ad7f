"""Daily warehouse loads, SCD Type 2 history and card-fraud reporting on Apache Spark."""

__version__ = "0.1.0"
