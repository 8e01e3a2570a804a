"""Readers for the lender's data: CSV extracts, their Parquet copies and streaming file sources."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier
from lendwright.sources.schemas import (
    CLICK_MEASURES,
    EXTRACTS,
    INPUT_TABLES,
    Schema,
    to_ddl,
)

log = logging.getLogger(__name__)

# RFC 4180 with a header row: quotes are escaped by doubling and whitespace is significant.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Extracts with free-text fields that may contain quoted newlines. The others have one record per line.
MULTI_LINE_EXTRACTS = ("customer_attributes", "customer_financials")

_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel uses
    # Unicode noncharacters and never appears in a file, where null is still an empty field.
    "nullValue": "￿null￿",
}

# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSED_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}

FILES_PER_BATCH = 1000


def read_extract(
    spark: SparkSession,
    extracts_dir: str,
    name: str,
    multi_line: Collection[str] = MULTI_LINE_EXTRACTS,
) -> DataFrame:
    """Read ``<extracts_dir>/<name>.csv`` using its declared dialect. Click measure columns are optional."""
    return read_csv(
        spark,
        f"{extracts_dir}/{name}.csv",
        EXTRACTS[name],
        name in multi_line,
        CLICK_MEASURES,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multi_line: bool = False,
    optional_cols: Collection[str] = (),
) -> DataFrame:
    """Read CSV files into the schema's columns, followed by any extra columns as strings.

    Columns are matched by header name, ignoring order and case; all files must have the same
    header. Only ``optional_cols`` may be missing, in which case they are null. Strings are preserved
    verbatim. An empty field is null, a quoted empty field is an empty string, and a number that
    cannot be cast to its type is null. Both LF and CRLF line endings are supported.

    The job fails when it reads a malformed record: a wrong field count, an unescaped quote or an
    unparseable ``snapshot_date``. Files are split across tasks unless ``multi_line`` is set.
    """
    # Without an explicit lineSep, the multi-line reader accepts only the first line ending style it detects.
    options = (
        CSV_DIALECT
        | _STRICT_READ_OPTIONS
        | ({"multiLine": True, "lineSep": "\n"} if multi_line else {})
    )
    raw_df = spark.read.options(**options).csv(path)
    header = [name.lower().removesuffix("\r") for name in raw_df.columns]
    missing_cols = [name for name in schema if name not in header]
    if missing_required := [name for name in missing_cols if name not in optional_cols]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    if missing_cols:
        log.warning("%s lacks %s, which will be null", path, ", ".join(missing_cols))
    has_trailing_cr, raw_df = raw_df.columns[-1].endswith("\r"), raw_df.toDF(*header)
    if has_trailing_cr:
        last_col = identifier(header[-1])
        raw_df = raw_df.withColumn(
            header[-1],
            F.expr(rf"regexp_replace(nullif({last_col}, '\r'), r'\r\z', '')"),
        )
    cast_exprs = {
        name: f"try_cast({'null' if name in missing_cols else name} as {dtype})"
        for name, dtype in schema.items()
    }
    if "snapshot_date" in cast_exprs:
        error_expr = "raise_error('malformed CSV record with the snapshot_date ' || left(snapshot_date, 100))"
        cast_exprs["snapshot_date"] = (
            f"coalesce({cast_exprs['snapshot_date']}, if(snapshot_date > ' ', {error_expr}, null))"
        )
    extra_cols = (identifier(name) for name in header if name not in schema)
    return raw_df.selectExpr(
        *(f"{expr} as {name}" for name, expr in cast_exprs.items()), *extra_cols
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> bool:
    """Write new CSV files that round-trip through ``read_csv``. Return whether they are multi-line."""
    string_cols = [identifier(name) for name, dtype in df.dtypes if dtype == "string"]
    observation = Observation()
    has_line_breaks = F.bool_or(F.concat_ws("", *string_cols).rlike(r"[\r\n]")).alias(
        "has_breaks"
    )
    options = CSV_DIALECT | (_COMPRESSED_WRITE_OPTIONS if compressed else {})
    df.observe(observation, has_line_breaks).write.options(**options).csv(path)
    return bool(observation.get.get("has_breaks"))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in ``input_dir``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
