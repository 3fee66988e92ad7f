"""Access to the corpus tables, each stored as ``<name>.parquet``, and to the tokenizer directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import prepare_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from :data:`SCHEMAS`."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
