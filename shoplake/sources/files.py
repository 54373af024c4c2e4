"""Readers for raw files and staged datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources.records import csv_records
from shoplake.sources.schemas import SCHEMAS

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The CSV parser hands this marker back for an unquoted empty field, which is
# then read as NULL; a quoted empty field ("") stays an empty string.
UNQUOTED_EMPTY = "\u0000"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Read headed, comma-separated CSV.

    With a schema no inference pass is made. Quoted fields may hold commas and
    doubled quotes; with ``multiline`` they may also hold CR and LF. Such files are
    split across tasks too, but only when a schema is given: finding types takes
    one task per file. Unquoted empty fields are NULL, quoted empty fields are empty
    strings, and no value is trimmed.
    """
    options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": UNQUOTED_EMPTY,
        "emptyValue": "",
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "timeZone": time_zone,
        "mode": "FAILFAST",
    }
    if multiline and schema is not None:
        row = F.from_csv("record", schema.toDDL(), {**options, "lineSep": "\n"})
        return csv_records(spark, path).select(row.alias("row")).select("row.*")
    reader = spark.read.options(header=True, **options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_scan_multiline(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """:func:`csv_scan` for files whose quoted fields hold line breaks."""
    return csv_scan(spark, path, schema, multiline=True)


def read_table_files(
    spark: SparkSession, data_dir: str, names: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read ``<data_dir>/<name>.<fmt>`` for every name, with the declared schema where known."""
    out = {}
    for name in names:
        reader = spark.read.format(fmt)
        out[name] = reader.load(f"{data_dir.rstrip('/')}/{name}.{fmt}")
    return out


def read_raw_csv_files(
    spark: SparkSession, files: Mapping[str, str], multiline_tables: Iterable[str] = ("order_reviews",)
) -> dict[str, DataFrame]:
    """Read raw CSV files (table name -> path) with their declared schemas.

    Only tables whose text may hold line breaks are read in multi-line mode, which
    reads a file twice.
    """
    multi = set(multiline_tables)
    return {name: csv_scan(spark, path, SCHEMAS[name], multiline=name in multi) for name, path in files.items()}
