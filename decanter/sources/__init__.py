"""Readers for staged tables and raw delivery files, and Parquet sinks."""

from decanter.sources.files import (
    read_csv_by_name,
    read_csv_with_header,
    read_json_array,
    read_sales_csv,
)
from decanter.sources.sinks import path_exists, write_partitioned, write_table
from decanter.sources.tables import read_table, register_views

__all__ = [
    "path_exists",
    "read_csv_by_name",
    "read_csv_with_header",
    "read_json_array",
    "read_sales_csv",
    "read_table",
    "register_views",
    "write_partitioned",
    "write_table",
]
