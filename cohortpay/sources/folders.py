"""Read folders of raw files into the same schemas as their archive tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.operators.ordering import with_row_number_from_runs
from cohortpay.sources import files
from cohortpay.sources.tables import has_table, read_table, table_path

CSV_READ_OPTIONS = {"lineSep": "\n", "pathGlobFilter": "*.csv"}


def _file_name(metadata_field: str = "file_name") -> Column:
    """Return the decoded name or ``file_path`` of a row's source file. Spark reports them percent-encoded."""
    return F.url_decode(
        F.replace(F.col(f"_metadata.{metadata_field}"), F.lit("+"), F.lit("%2B"))
    )


def with_line_location(
    text_df: DataFrame, file_name: Column | None = None
) -> DataFrame:
    """Select ``file_name``, ``block`` (the file block's start offset) and ``line`` from a text file scan."""
    file_name = _file_name() if file_name is None else file_name
    block_start = F.col("_metadata.file_block_start")
    return text_df.select(
        file_name.alias("file_name"),
        block_start.alias("block"),
        F.col("value").alias("line"),
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``with_line_location``. Large files stay split across tasks."""
    return with_row_number_from_runs(
        lines_df, ["file_name"], "block", "line_no"
    ).select("file_name", "line_no", "line")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return with_line_numbers(
        with_line_location(spark.read.options(**CSV_READ_OPTIONS).text(str(folder)))
    )


def read_salary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``salary_lines`` table, falling back to the lines of the folder's ``*.csv`` files."""
    if has_table(spark, data_dir, "salary_lines"):
        return read_table(spark, data_dir, "salary_lines")
    return read_csv_lines(spark, data_dir)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``extract_lines`` table, falling back to a recursive ``*.csv`` scan with relative paths as file names."""
    if has_table(spark, data_dir, "extract_lines"):
        return read_table(spark, data_dir, "extract_lines")
    folder = files.qualify_path(spark, str(data_dir))
    text_df = spark.read.options(**CSV_READ_OPTIONS, recursiveFileLookup=True).text(
        folder
    )
    relative_path = F.substr(
        _file_name("file_path"), F.lit(len(folder.rstrip("/")) + 2)
    )
    return with_line_numbers(with_line_location(text_df, relative_path))


def compute_deliveries_fingerprint(spark: SparkSession, data_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of the ``read_salary_lines`` input files without opening them."""
    reader = spark.read.format("binaryFile")
    if has_table(spark, data_dir, "salary_lines"):
        files_df = reader.load(table_path(data_dir, "salary_lines"))
    else:
        files_df = reader.load(
            str(data_dir), pathGlobFilter=CSV_READ_OPTIONS["pathGlobFilter"]
        )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``case_files`` table, falling back to ``*.json`` files with modification time as ``received_at``."""
    if has_table(spark, data_dir, "case_files"):
        return read_table(spark, data_dir, "case_files")
    documents_df = spark.read.text(
        str(data_dir), wholetext=True, pathGlobFilter="*.json"
    )
    modified_at = F.col("_metadata.file_modification_time")
    modified_at_utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(modified_at),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return documents_df.select(
        _file_name().alias("file_name"),
        F.col("value").alias("content"),
        modified_at_utc.alias("received_at"),
    )
