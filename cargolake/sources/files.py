"""Shipment files: CSV and Parquet exports and their typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.schemas import SHIPMENT_COLUMNS, SHIPMENT_HISTORY

FORMATS = ("csv", "parquet", "both")

# CSV dialect of the exports: a header line, comma separators, double quotes
# around fields holding a comma, quote or line break, a doubled quote inside
# quotes, an empty field for null, and white space written as it is.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Rows per output file, so exports of any size come out in files of a
# manageable size rather than one file per (possibly huge) partition.
MAX_RECORDS_PER_FILE = 5_000_000


def export_shipments(df: DataFrame, out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write the shipment rows in the fixed column order, replacing earlier
    output.  Returns the written folder per format.

    With ``both`` the input plan runs once per format; inputs are table scans
    or deterministic generators, so both exports hold the same rows without
    caching the whole table.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    rows = df.select(*SHIPMENT_COLUMNS)
    written = {}
    if fmt in ("csv", "both"):
        path = f"{out_dir.rstrip('/')}/csv"
        rows.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).options(
            **CSV_WRITE_OPTIONS
        ).csv(path)
        written["csv"] = path
    if fmt in ("parquet", "both"):
        path = f"{out_dir.rstrip('/')}/parquet"
        rows.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
        written["parquet"] = path
    return written


def read_shipment_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read shipment CSV with the declared schema; a file whose header names
    differ from the schema, or a value that does not parse, fails the read.

    Quoted fields may hold line breaks, which makes each file one read task.
    Files known to have none can pass ``multiline=False`` so large files are
    split across tasks.
    """
    options = {**CSV_READ_OPTIONS, "multiLine": str(multiline).lower()}
    return spark.read.schema(SHIPMENT_HISTORY).options(**options).csv(path)


def read_shipment_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHIPMENT_HISTORY).parquet(path)


def ingest_shipment_csv(spark: SparkSession, path: str, table: str, location: str | None = None) -> DataFrame:
    """Load shipment CSV files into catalog table ``table`` with the declared
    schema (creating its namespace if needed) and return the table.

    The read fails fast on a header whose names or order differ from the
    schema and on a value that does not parse; writing every column forces
    every value to be parsed, so no bad row slips through unread.
    """
    from cargolake.sources.catalog import save_table

    return save_table(read_shipment_csv(spark, path), table, location=location)
