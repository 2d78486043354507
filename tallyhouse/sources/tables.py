"""Read the raw Parquet tables in a data folder, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    CATALOG_FIELDS,
    DETAIL_FIELDS,
    DETAIL_REQUIRED,
    ORDER_LEVEL_FIELDS,
    TRAFFIC_FIELDS,
    require_columns,
    string_columns_ddl,
)
from tallyhouse.storage import get_file_count_and_size, glob_paths

SCHEMAS = {
    "order_sheet": f"row_no bigint, {string_columns_ddl(DETAIL_FIELDS)}, received_at timestamp_ntz",
    "platform_orders": f"row_no bigint, {string_columns_ddl(ORDER_LEVEL_FIELDS)}, received_at timestamp_ntz",
    "upload_lines": f"row_no bigint, {string_columns_ddl(DETAIL_FIELDS)}",
    "traffic_counts": f"{string_columns_ddl(TRAFFIC_FIELDS)}, received_at timestamp_ntz",
    "product_master": f"row_no bigint, {string_columns_ddl(CATALOG_FIELDS)}, received_at timestamp_ntz",
    "order_files": "file_id bigint, file_name string, content binary",
    "header_aliases": "header string, profile string, field string",
}

_REQUIRED_IN_STREAMS = {
    "order_sheet": ("row_no", *DETAIL_REQUIRED),
    "traffic_counts": TRAFFIC_FIELDS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema of its files, so that missing columns can be distinguished from blank ones."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if glob_paths(spark, data_dir, f"{name}.parquet")
        else None
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A declared column missing from the files would silently be null, so existing files are validated first.
    """
    path = f"{data_dir}/{name}.parquet"
    if name in _REQUIRED_IN_STREAMS and get_file_count_and_size(spark, path)[1]:
        require_columns(
            spark.read.parquet(path), _REQUIRED_IN_STREAMS[name], f"The table {name}"
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream source requires a folder or a glob pattern. Using a glob lets the name match a single file too.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
