"""Parse delivered CSV files that differ in separator, header spelling and column order.

Spark's CSV reader applies one dialect and column order to a whole directory, and does not report why
it rejects a line. Deliveries are therefore read as a DataFrame of lines (`line_id`, `file_name`,
`line_text`): headers are aggregated to one row per file and joined to the remaining lines.
No file has to be collected into a single task. Multiline records are not supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from rodante.functions.codes import decode
from rodante.functions.text import all_non_empty, null_if_token
from rodante.operators.lookup import lookup
from rodante.operators.rows import select_once
from rodante.operators.sizing import Measured
from rodante.sources.csv_grammar import CsvGrammar
from rodante.sources.files import list_files, with_file_position

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
REJECT_REASONS = ("unusable_file", "broken_quote", "too_many_cells")


@dataclass(frozen=True)
class FileLayout:
    """The accepted header spellings for each supported field, and which fields are required."""

    spellings: Mapping[str, Sequence[str]]
    required: Sequence[str]

    @property
    def fields(self) -> list[str]:
        return list(self.spellings)

    @property
    def field_by_header(self) -> dict[str, str]:
        return {
            header: name
            for name, headers in self.spellings.items()
            for header in headers
        }


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as one row per line, with `line_id` increasing by file name and position in the file."""
    scan_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )
    return with_file_position(scan_df, list_files(spark, path), "line_id").select(
        "line_id", "file_name", "line_text"
    )


def split_cells(line: Column, separator: Column) -> Column:
    """Split a line with `CsvGrammar`, on semicolons if `separator` is a semicolon and on commas otherwise."""
    return when(separator == ";", CsvGrammar(";").cells(line)).otherwise(
        CsvGrammar(",").cells(line)
    )


def parse_file_headers(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per file with its dialect, line counts and whether its header has all required fields.

    `positions` holds the 1-based cell index of each layout field, or 0 if the field is missing.
    """
    first_line = coalesce(min_by("line_text", "line_id"), lit(""))
    data_line_count = count_if(all_non_empty("line_text")) - (first_line != "").cast(
        "long"
    )
    files_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_line_id"),
        first_line.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        when(first_line.contains(";"), ";").otherwise(",").alias("separator"),
        regexp_replace(first_line, rf"\A{BYTE_ORDER_MARK}", "").alias("_header"),
        data_line_count.alias("data_lines"),
        (count("*") - 1 - data_line_count).alias("blank_lines"),
    )

    header = when(col("_header") != "", split_cells(col("_header"), col("separator")))
    field_names = transform(
        coalesce(header, array()), lambda cell: decode(cell, layout.field_by_header, "")
    )
    missing_fields = array_except(lit(sorted(layout.required)), "_named")
    return (
        files_df.withColumn("_named", field_names)
        .withColumns(
            {
                "header_cells": size("_named"),
                "unknown_cells": size("_named") - size(array_remove("_named", "")),
                "missing_required": array_join(missing_fields, ","),
                "usable": size(missing_fields) == 0,
                "positions": transform(
                    lit(layout.fields), lambda name: array_position("_named", name)
                ),
            }
        )
        .drop("_header", "_named")
    )


def classify_lines(
    lines_df: DataFrame, headers: DataFrame | Measured, layout: FileLayout
) -> DataFrame:
    """Parse data lines into fields, skipping headers and blanks. Rejected lines keep their text and get a `reason`.

    The reason is the first of `REJECT_REASONS` that applies. Null tokens and missing cells become null.
    """
    dialects = headers.select(
        "file_name",
        "header_line_id",
        "separator",
        "header_cells",
        "usable",
        "positions",
    )
    non_empty_df = lines_df.select("line_id", "file_name", "line_text").where(
        col("line_text") != ""
    )
    data_df = lookup(non_empty_df, dialects, ["file_name"], "inner").where(
        col("line_id") != col("header_line_id")
    )
    cells = when(col("usable"), split_cells(col("line_text"), col("separator")))
    unusable_file, broken_quote, too_many_cells = REJECT_REASONS
    reason = (
        when(~col("usable"), unusable_file)
        .when(col("cells").isNull(), broken_quote)
        .when(size("cells") > col("header_cells"), too_many_cells)
    )
    cells_df = select_once(
        data_df,
        *non_empty_df.columns,
        "usable",
        "header_cells",
        "positions",
        cells.alias("cells"),
    )
    field_exprs = [
        f"get(cells, int(positions[{index}]) - 1) AS `{name}`"
        for index, name in enumerate(layout.fields)
    ]
    text_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
    parsed_df = cells_df.withColumn("reason", reason).selectExpr(
        "line_id", "file_name", "reason", text_expr, *field_exprs
    )
    return parsed_df.withColumns(
        {name: null_if_token(col(name)) for name in layout.fields}
    )


def records(classified_df: DataFrame) -> DataFrame:
    """Return the valid records, with one column per field."""
    return classified_df.where(col("reason").isNull()).drop("reason", "line_text")


def bad_lines(classified_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and reject reason."""
    return classified_df.where(col("reason").isNotNull()).select(
        "line_id", "file_name", "reason", "line_text"
    )
