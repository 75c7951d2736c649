"""Parse delivered semicolon-delimited CSV lines using each file's own header.

Only the headers are grouped by file. Data lines are parsed without grouping, so one very large file
parallelises as well as many small ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import (
    CATEGORICAL_COLUMNS,
    DATA_COLUMNS,
    IDENTIFIER_COLUMNS,
    MEASURE_COLUMNS,
    ROW_ID,
    SALARY_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
    YEAR,
)
from cohortpay.functions.barrier import evaluate_once
from cohortpay.functions.conditions import any_of, count_true
from cohortpay.functions.delimited import (
    field_value,
    has_unclosed_quote,
    split_fields,
    strip_line,
    unquote,
)
from cohortpay.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    parse_year,
    percent,
)
from cohortpay.operators.joins import join_lookup, estimate_row_bytes
from cohortpay.sources.scratch import materialize, materialize_with_totals

LINE_KEY = ("file_name", "line_no")
EXTRA_COLUMNS = "extra_columns"
RAW_YEAR_COLUMN = "year_as_written"
# Ordered narrowest to widest; a column takes the widest type that any of its values requires.
INFERRED_TYPES = ("empty", "integer", "double", "string")
MAX_COLUMNS = 10_000
# Column names reserved by the data preparation steps.
RESERVED_NAMES = (
    ROW_ID,
    "split",
    "target",
    "years_since_graduation",
    "unseen_categories",
    "prediction",
)


@dataclass(frozen=True)
class ParsedDeliveries:
    """Parsed files: one row per file in ``headers`` and one per non-empty data line in ``lines``."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def parse(cls, raw_lines_df: DataFrame) -> ParsedDeliveries:
        """Map each line's fields to columns by header name and add a validation ``status``.

        The input may hold merged records from ``merge_multiline_records``, whose ``line_count`` is preserved.
        """
        stripped_df = raw_lines_df.withColumn("text", strip_line(F.col("line")))
        headers_df = _parse_headers(stripped_df)
        headers_df, size_bytes = materialize_with_totals(
            headers_df, "headers", estimate_row_bytes(headers_df.drop("names"))
        )
        joined_df = join_lookup(
            stripped_df,
            headers_df.drop("names"),
            ["file_name"],
            spread_by=["line_no"],
            lookup_bytes=size_bytes,
        )
        data_df = joined_df.filter(
            (F.col("line_no") > F.col("header_line")) & (F.col("text") != "")
        )
        return cls(
            headers_df,
            _parse_lines(
                data_df,
                [name for name in (*LINE_KEY, "line_count") if name in data_df.columns],
            ),
        )

    def checked(self) -> DataFrame:
        """Materialize each line's status and values to avoid reparsing. Only rejected lines keep their raw text."""
        rejected_text = F.when(F.col("status") != "ok", F.col("line"))
        return materialize(
            self.lines.drop("fields").withColumn("line", rejected_text), "lines"
        )

    def column_types(self) -> DataFrame:
        """Infer each file's schema, returning every column's first 1-based ``position`` and its type."""
        fields_df = get_accepted_lines(self.lines).select(
            "file_name", F.posexplode("fields").alias("index", "value")
        )
        value = F.col("value")
        type_rank = (
            F.when(value.isNull(), 0)
            .when(value.rlike(INTEGER_PATTERN), 1)
            .when(value.rlike(DECIMAL_PATTERN), 2)
        )
        types_df = fields_df.groupBy("file_name", "index").agg(
            F.max(type_rank.otherwise(3)).alias("kind")
        )
        names_df = self.headers.select(
            "file_name", F.posexplode("names").alias("index", "column_name")
        )
        first_positions_df = names_df.groupBy("file_name", "column_name").agg(
            F.min("index").alias("index")
        )
        return first_positions_df.join(types_df, ["file_name", "index"], "left").select(
            "file_name",
            "column_name",
            (F.col("index") + 1).alias("position"),
            F.get(
                F.array(*map(F.lit, INFERRED_TYPES)), F.coalesce("kind", F.lit(0))
            ).alias("inferred_type"),
        )

    def quality(self) -> DataFrame:
        """Return per-file data quality metrics: rejected lines, plus duplicates and nulls among accepted lines."""
        is_valid = F.col("status") == "ok"
        dedup_columns = [
            name for name in DATA_COLUMNS if name not in IDENTIFIER_COLUMNS
        ]
        records_df = self.lines.groupBy(
            "file_name", is_valid.alias("good"), *dedup_columns
        ).agg(
            F.count("*").alias("lines"),
            F.sum(count_true(F.col(name).isNull() for name in DATA_COLUMNS)).alias(
                "gaps"
            ),
        )
        is_valid = F.col("good")
        line_count = F.col("lines")
        counts_df = records_df.groupBy("file_name").agg(
            F.sum(line_count).alias("data_lines"),
            F.sum(F.when(is_valid, line_count)).alias("accepted_lines"),
            F.sum(F.when(~is_valid, line_count)).alias("rejected_lines"),
            F.sum(F.when(is_valid, line_count - 1)).alias("duplicate_lines"),
            F.sum(F.when(is_valid, F.col("gaps"))).alias("missing_cells"),
            F.sum(F.when(is_valid & F.col(TARGET).isNull(), line_count)).alias(
                "missing_targets"
            ),
        )
        report_df = (
            self.headers.select("file_name")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )
        missing_percent = percent(
            F.col("missing_cells"), F.col("accepted_lines") * len(DATA_COLUMNS)
        )
        return report_df.select(
            *report_df.columns[:-1],
            missing_percent.alias("missing_percent"),
            "missing_targets",
        )

    def extract_as_delivered(self, validated_df: DataFrame) -> DataFrame:
        """Return the accepted lines as an extract with only the columns that appear in at least one header.

        The year is left unparsed. An unknown column is a double if its values are numeric in every
        file, and a string otherwise.
        """
        has_strings = F.bool_or(F.col("inferred_type") == "string")
        is_text = dict(
            self.column_types()
            .groupBy("column_name")
            .agg(has_strings)
            .take(MAX_COLUMNS + 1)
        )
        if len(is_text) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} different columns"
            )
        extra_columns = [
            typed_column(name, is_text[name]).alias(alias)
            for name, alias in sanitize_column_names(
                sorted(set(is_text) - set(DATA_COLUMNS))
            ).items()
        ]
        known_columns = [name for name in DATA_COLUMNS if name in is_text]
        return (
            get_accepted_lines(validated_df)
            .withColumn(YEAR, F.col(RAW_YEAR_COLUMN))
            .select(_line_id(), *known_columns, *extra_columns)
        )


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("status") == "ok").drop("status", "line")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("status") != "ok").select(*LINE_KEY, "status", "line")


def typed_column(name: str, is_text: bool) -> Column:
    """Return the typed column of accepted lines for a header name. ``is_text`` applies only to unknown columns."""
    if name in DATA_COLUMNS:
        return F.col(name)
    raw_value = F.try_element_at(EXTRA_COLUMNS, F.lit(name))
    return raw_value if is_text else parse_number(raw_value)


def to_extract(accepted_df: DataFrame) -> DataFrame:
    """Project accepted lines to an extract of the fifteen data columns, with ``file:line`` as the row ID."""
    return accepted_df.select(_line_id(), *DATA_COLUMNS)


def infer_column_role(name: Column, inferred_type: Column) -> Column:
    """Return a column's role in data preparation. Categorical and numeric columns become features."""
    return (
        F.when(name.isin(*IDENTIFIER_COLUMNS), "identifier")
        .when(name == TARGET, "target")
        .when(name.isin(*SALARY_COLUMNS), "other_salary")
        .when(name.isin(*CATEGORICAL_COLUMNS), "category")
        .when(inferred_type == "string", "dropped")
        .otherwise("numeric")
    )


def sanitize_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Map each unknown header to a sanitized name that is case-insensitively unique among all columns."""
    used_names = {*DATA_COLUMNS, *RESERVED_NAMES}
    name_by_header = {}
    for header in headers:
        name = re.sub(r"\W+", "_", header).strip("_") or "unnamed"
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        name_by_header[header] = name
    return name_by_header


def _line_id() -> Column:
    return F.concat_ws(":", *LINE_KEY).alias(ROW_ID)


def _parse_headers(stripped_df: DataFrame) -> DataFrame:
    """Parse each file's header and column indexes, which are null for a file with only empty lines."""
    line_no = F.when(F.col("text") != "", F.col("line_no"))
    names = F.col("names")
    # Carrying the text through the aggregation would sort every line, so look headers up by line number.
    header_keys_df = stripped_df.groupBy("file_name").agg(
        F.min(line_no).alias("line_no")
    )
    header_keys_df, size_bytes = materialize_with_totals(
        header_keys_df, "first-lines", estimate_row_bytes(header_keys_df)
    )
    matched_df = join_lookup(
        stripped_df,
        header_keys_df,
        LINE_KEY,
        spread_by=["line_no"],
        how="left_semi",
        lookup_bytes=size_bytes,
    )
    matched_df = matched_df.select(
        *LINE_KEY, F.transform(split_fields(F.col("text")), unquote).alias("names")
    )
    headers_df = matched_df.unionByName(
        header_keys_df.filter(F.isnull("line_no")), allowMissingColumns=True
    )
    headers_df = headers_df.withColumnRenamed("line_no", "header_line")
    known_names = F.array(*map(F.lit, DATA_COLUMNS))

    def find_indexes(column_names: Column) -> Column:
        return F.transform(
            column_names, lambda name: (F.array_position(names, name) - 1).cast("int")
        )

    return headers_df.withColumns(
        {
            "width": F.array_size(names),
            "known_indexes": find_indexes(known_names),
            "extra_names": F.array_except(names, known_names),
            "extra_indexes": find_indexes(F.array_except(names, known_names)),
        }
    )


def _parse_lines(lines_df: DataFrame, passthrough_columns: Iterable[str]) -> DataFrame:
    """Split lines into ``fields`` and parse their values, which are null unless the status is ``ok``."""

    def get_field(name: str) -> Column:
        return F.get("fields", F.col("known_indexes")[DATA_COLUMNS.index(name)])

    # Working on arrays keeps the generated code small enough for the JVM to compile.
    measures = F.array(*map(get_field, MEASURE_COLUMNS))
    split_df = lines_df.withColumn(
        "fields", evaluate_once(F.transform(split_fields(F.col("text")), field_value))
    )
    parsed_df = split_df.withColumn(
        "numbers", evaluate_once(F.transform(measures, parse_number))
    )
    numbers = {name: F.col("numbers")[i] for i, name in enumerate(MEASURE_COLUMNS)}
    status = (
        F.when(has_unclosed_quote(F.col("text")), "open_quote")
        .when(F.array_size("fields") > F.col("width"), "extra_fields")
        .when(
            any_of(
                numbers[name].isNull() & get_field(name).isNotNull()
                for name in MEASURE_COLUMNS
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    extra_values = F.transform("extra_indexes", lambda index: F.get("fields", index))
    values = {
        **{name: get_field(name) for name in TEXT_COLUMNS},
        YEAR: parse_year(get_field(YEAR)),
        **numbers,
        EXTRA_COLUMNS: F.map_from_arrays("extra_names", extra_values),
        RAW_YEAR_COLUMN: get_field(YEAR),
    }
    is_valid = F.col("status") == "ok"
    value_columns = [
        F.when(is_valid, value).alias(name) for name, value in values.items()
    ]
    return parsed_df.withColumn("status", evaluate_once(status)).select(
        *passthrough_columns, "status", *value_columns, "line", "fields"
    )
