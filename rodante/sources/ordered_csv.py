"""Parallel CSV reader that preserves file order and gives the same result at any input size.

Files are scanned as plain text lines, so they can be split across tasks. Nearly every line is a
complete record and is parsed without a shuffle. A first pass isolates the few *irregular* lines:
those that open or close a quoted cell, contain several records, or are malformed. Only these are
sorted and reassembled into records, which detects every malformed record before anything is loaded.
"""

import csv
import logging
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from rodante.errors import DamagedSourceError
from rodante.operators.lookup import lookup
from rodante.operators.ordered import (
    OrderedGroups,
    next_non_null,
    number_rows,
    previous_non_null,
    running_total,
)
from rodante.operators.packing import Packing
from rodante.operators.rows import union_all
from rodante.operators.sizing import Measured, materialize, create_local_dataframe
from rodante.session import map_concurrently
from rodante.sources.csv_grammar import CsvGrammar
from rodante.sources.files import ListedFile, Location, list_files, with_fixed_splits

log = logging.getLogger(__name__)

# A quoted cell that is still open after this many lines is treated as unclosed.
MOST_LINES = 10_000
# Two stray quotes merge the records between them into one cell. Flag cells with more header-width lines than this.
MOST_INNER_RECORDS = 2

_HEAD_BYTES = 256 * 1024
# A position stores the line number in its high bits and the record's index within the line in its low bits.
_RECORD_BITS = 22
# Records are counted per block of this many 64-bit bitmap words, with one bit per line.
_WORDS_PER_BLOCK = 8


class _FileHeader(NamedTuple):
    """A file's header, its position, and the most common line ending, which is only used to split lines."""

    headers: list[str]
    position: int
    line_end: str


class CsvFiles:
    """Reads a UTF-8 file, or a directory of files with the same header, using `CsvGrammar`.

    A record with too few cells is padded. One with too many cells, malformed quoting, or quotes that
    enclose other records raises `DamagedSourceError`. The header is each file's first record or,
    to skip title rows, the first record with a cell equal to `header_with`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        separator: str = ",",
        header_with: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._grammar = CsvGrammar(separator)
        self.listing = list_files(spark, path)
        self._heads = map_concurrently(
            spark, lambda file: self._read_head(file, header_with), self.listing
        )
        self.headers = next(
            (file_header.headers for file_header in self._heads if file_header.headers),
            [],
        )
        for file, file_header in zip(self.listing, self._heads):
            if file_header.headers and file_header.headers != self.headers:
                raise DamagedSourceError("different_header", file.uri, 0)

    def _read_head(self, file: ListedFile, header_with: str | None) -> _FileHeader:
        content = Location(self._spark, unquote(file.uri)).read_start(_HEAD_BYTES)
        text = content.decode("utf-8-sig", "replace")
        is_whole_file = len(content) < _HEAD_BYTES
        masked_text = re.sub(self._grammar.record_pattern, ".", text)
        line_end = (
            "\r"
            if masked_text.count("\r") - masked_text.count("\r\n")
            > masked_text.count("\n")
            else "\n"
        )
        position, offset = -1, 0
        for record in re.finditer(self._grammar.record_pattern, text):
            starts_line = line_end in text[offset : record.start()]
            position = (
                text.count(line_end, 0, record.start()) << _RECORD_BITS
                if starts_line
                else position + 1
            )
            offset = record.end()
            try:
                cells = next(
                    csv.reader(
                        [record[0]], delimiter=self._grammar.separator, strict=True
                    )
                )
            except csv.Error as error:
                raise DamagedSourceError("broken_header", file.uri, 0) from error
            if header_with in (None, *map(str.strip, cells)) and (
                is_whole_file or offset < len(text)
            ):
                return _FileHeader(cells, position, line_end)
        if offset or not is_whole_file:
            raise DamagedSourceError("no_header", file.uri, 0)
        return _FileHeader([], position, line_end)

    def records(self) -> DataFrame:
        """Return each record's `cells` and a `position` ordered by file name, then by order within the file.

        The whole source is validated eagerly, and the first malformed record raises `DamagedSourceError`.
        """
        if not self.headers:
            return create_local_dataframe(
                self._spark, [], "position long, cells array<string>"
            )
        grammar = self._grammar
        text = F.col("text")
        lines = self._lines()
        is_regular = grammar.is_one_record(
            text, len(self.headers)
        ) & ~grammar.closes_cell(text)
        irregular_line = when(~is_regular, struct("row", "text")).alias("irregular")
        row_bounds = F.min("row").alias("first_row"), F.max("row").alias("last_row")
        first_pass = materialize(
            lines.groupBy("file", "split", irregular_line).agg(*row_bounds)
        )
        splits = self._number_splits(first_pass.frame)

        def with_line_numbers(df: DataFrame) -> DataFrame:
            return lookup(df, splits, ["file", "split"], "inner").withColumn(
                "line_no", F.col("row") + F.col("shift")
            )

        irregular = with_line_numbers(
            first_pass.frame.where("irregular IS NOT NULL").select(
                "file", "split", "irregular.*"
            )
        )
        irregular = _with_record_start_lines(
            Measured(irregular, first_pass.row_count, first_pass.column_bytes), grammar
        )
        regular = with_line_numbers(lines.where(is_regular))
        quoted_lines = materialize(_find_lines_inside_quotes(irregular))
        if quoted_lines.row_count:
            irregular = union_all(
                [
                    irregular,
                    lookup(
                        with_line_numbers(lines), quoted_lines, ["line_no"], "inner"
                    ),
                ]
            )
            regular = lookup(regular, quoted_lines, ["line_no"], "left_anti")
        assembled = materialize(_filter_after_header(self._join_lines(irregular))).frame

        cells = grammar.cells(btrim(text, lit("\r\n")), is_sound=True)
        record_cols = {"position": shiftleft("line_no", _RECORD_BITS), "cells": cells}
        records = union_all(
            [
                _filter_after_header(
                    regular.where(text.rlike(r"[^ \t\r\n]")).withColumns(record_cols)
                ),
                assembled,
            ]
        )
        first_error = F.min(
            when(F.col("fault").isNotNull(), struct("position", "file", "fault"))
        )
        error, multiline_count, max_lines = assembled.agg(
            first_error, count_if(F.col("lines") > 1), F.max("lines")
        ).first()
        if error:
            counts = count_if(F.col("file") == error.file), count_if(
                F.col("file") < error.file
            )
            in_same_file, in_earlier_files = (
                records.where(F.col("position") < error.position).agg(*counts).first()
            )
            raise DamagedSourceError(
                error.fault,
                self.listing[error.file].uri,
                in_same_file + 1,
                in_earlier_files,
            )
        if multiline_count:
            log.info(
                "%d records of %s span lines, the longest %d of them",
                multiline_count,
                self._path,
                max_lines,
            )
        return records.select("position", "cells")

    def columns(self, position: str, **indexes: int | None) -> DataFrame:
        """Select each record's `position` and the cells at the given indexes. Empty or missing cells are null."""
        cells = {
            name: f"get(cells, {-1 if index is None else index})"
            for name, index in indexes.items()
        }
        value_exprs = [
            f"CASE WHEN {cell} <> '' THEN {cell} END AS `{name}`"
            for name, cell in cells.items()
        ]
        return self.records().selectExpr(f"position AS `{position}`", *value_exprs)

    def _lines(self) -> DataFrame:
        """Read each line's `text` with its `file` index, `split` and `row`, which are stable across passes."""
        uris = [file.uri for file in self.listing]
        line_ends = sorted({file_header.line_end for file_header in self._heads})
        scans = []
        for line_end in line_ends:
            scan = self._spark.read.text(self._path, lineSep=line_end)
            if len(line_ends) > 1:
                matching_uris = [
                    uri
                    for uri, file_header in zip(uris, self._heads)
                    if file_header.line_end == line_end
                ]
                scan = scan.where(F.col("_metadata.file_path").isin(matching_uris))
            metadata_exprs = (
                "_metadata.file_path AS uri",
                "_metadata.file_block_start AS split",
            )
            scans.append(
                scan.selectExpr(
                    *metadata_exprs,
                    "monotonically_increasing_id() AS row",
                    "value AS text",
                )
            )
        file_ids = create_local_dataframe(
            self._spark, list(enumerate(uris)), "file int, uri string"
        )
        file_lookup = Measured(file_ids, len(uris), {"uri": sum(map(len, uris))})
        lines = lookup(union_all(scans), file_lookup, ["uri"], "inner")
        return with_fixed_splits(lines.drop("uri"))

    def _number_splits(self, first_pass: DataFrame) -> Measured:
        """Compute each split's `shift`, the offset from its row IDs to line numbers.

        This collects one row per split to the driver, where Spark's own plan already has an entry per split.
        """
        split_bounds = (
            first_pass.groupBy("file", "split")
            .agg(F.min("first_row"), F.max("last_row"))
            .collect()
        )
        rows, file_starts, line_no = [], {}, 0
        for file, split, first_row, last_row in sorted(split_bounds):
            if file not in file_starts:
                # Leave a gap so that an unclosed quote in one file cannot consume the next file's lines.
                line_no = file_starts[file] = line_no + MOST_LINES
            file_header = self._heads[file]
            header_position = (file_starts[file] << _RECORD_BITS) + file_header.position
            rows.append(
                (
                    file,
                    split,
                    line_no - first_row,
                    header_position,
                    file_header.line_end,
                )
            )
            line_no += last_row - first_row + 1
        schema = (
            "file int, split long, shift long, header_position long, line_end string"
        )
        return Measured(
            create_local_dataframe(self._spark, rows, schema), len(rows), {}
        )

    def _join_lines(self, irregular: DataFrame) -> DataFrame:
        """Reassemble lines into records, each with its `position`, `cells`, number of `lines` and any `fault`."""
        within_limit = irregular.where(
            F.col("line_no") - F.col("first_line") < MOST_LINES
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "text")))[
            "text"
        ].alias("pieces")
        blocks = within_limit.groupBy(
            "file", "header_position", "line_end", "first_line"
        ).agg(sorted_lines)
        matches = regexp_extract_all(
            expr("array_join(pieces, line_end)"), lit(self._grammar.record_pattern), 0
        )
        records = blocks.select(
            "file",
            "header_position",
            "first_line",
            posexplode(matches).alias("index", "record"),
        )
        record = F.col("record")
        is_malformed = F.col("cells").isNull()
        num_columns = len(self.headers)
        encloses_records = lit(num_columns > 2) & (
            self._grammar.inner_records(record, num_columns) > MOST_INNER_RECORDS
        )
        error_code = (
            when(is_malformed & self._grammar.opens_cell(record), "unclosed_quote")
            .when(is_malformed, "text_after_quote")
            .when(size("cells") > num_columns, "too_many_cells")
            .when(encloses_records, "swallowed_records")
            .when(F.col("index") >= 1 << _RECORD_BITS, "endless_line")
        )
        position = (shiftleft("first_line", _RECORD_BITS) + F.col("index")).alias(
            "position"
        )
        line_count = 1 + regexp_count(record, lit(r"\r\n?|\n"))
        parsed = records.withColumns(
            {"cells": self._grammar.cells(record), "lines": line_count}
        )
        return parsed.select(
            "file",
            "header_position",
            position,
            "cells",
            "lines",
            error_code.alias("fault"),
        )


def number_records(records: DataFrame, position: str, name: str) -> DataFrame:
    """Assign row numbers 1..N to `CsvFiles` records, ordered by `position`.

    A bitmap marks the lines on which a record starts, so row numbers come from bit counts without
    shuffling the records. Falls back to a sort only if a line contains several records.
    """
    line_no = shiftright(position, _RECORD_BITS)
    word_index = shiftright(line_no, 6) % _WORDS_PER_BLOCK
    bit_index = (line_no % 64).cast("int")
    with_block = records.withColumn(
        "_block", call_function("div", line_no, lit(64 * _WORDS_PER_BLOCK))
    )
    bit_mask = call_function("shiftleft", expr("1L"), bit_index)
    word_cols = [f"_word_{n}" for n in range(_WORDS_PER_BLOCK)]
    bitmap_aggs = [
        bit_or(when(word_index == i, bit_mask).otherwise(0)).alias(col)
        for i, col in enumerate(word_cols)
    ]
    blocks = materialize(
        with_block.groupBy("_block").agg(count("*").alias("_records"), *bitmap_aggs)
    )
    if not blocks.frame.where(
        F.col("_records") > sum(map(bit_count, word_cols))
    ).isEmpty():
        packing = Packing.of(records)
        return packing.unpack(number_rows(packing.pack(records), [position], name))

    totals = (
        OrderedGroups.of(blocks, [], ["_block"])
        .with_columns(_through=running_total(F.col("_records")))
        .frame
    )
    current_word = get(array(*word_cols), word_index.cast("int"))
    remaining_count = bit_count(
        call_function("shiftrightunsigned", current_word, bit_index)
    )
    remaining_count += sum(
        when(word_index < i, bit_count(col)).otherwise(0)
        for i, col in enumerate(word_cols)
    )
    row_number = (F.col("_through") - remaining_count + 1).alias(name)
    return lookup(with_block, totals, ["_block"], "inner").select(
        *records.columns, row_number
    )


def _filter_after_header(records: DataFrame) -> DataFrame:
    return records.where(F.col("position") > F.col("header_position"))


def _with_record_start_lines(irregular: Measured, grammar: CsvGrammar) -> DataFrame:
    """Add each line's record start (`first_line`), quote state (`ends_inside`) and next irregular line (`next_line`)."""
    line_no = F.col("line_no")
    opens = F.col("opens")
    closes = F.col("closes")
    text = F.col("text")
    transitions = irregular.frame.withColumns(
        {"opens": grammar.opens_cell(text), "closes": grammar.closes_cell(text)}
    )
    # A line that could both open and close a quoted cell toggles the quote state. One that does only one sets it.
    toggle = (opens & closes).cast("long")
    starts_inside = (coalesce("settled", lit(0)) + F.col("flips") - toggle).bitwiseAND(
        1
    ) == 1
    return (
        OrderedGroups.of(
            Measured(transitions, irregular.row_count, irregular.column_bytes),
            ["file"],
            ["line_no"],
        )
        .with_columns(flips=running_total(toggle), next_line=next_non_null(line_no))
        .with_columns(
            settled=previous_non_null(
                when(opens != closes, opens.cast("long") + F.col("flips"))
            )
        )
        .with_columns(opened_at=previous_non_null(when(~starts_inside, line_no)))
        .frame.withColumns(
            {
                "first_line": when(starts_inside, F.col("opened_at")).otherwise(
                    line_no
                ),
                "ends_inside": when(starts_inside, ~closes).otherwise(opens),
            }
        )
    )


def _find_lines_inside_quotes(irregular: DataFrame) -> DataFrame:
    """Find the lines that look like complete records but are inside a quoted cell."""
    start = F.col("line_no") + 1
    stop = least("next_line", F.col("first_line") + MOST_LINES)
    gaps = irregular.where(F.col("ends_inside") & (start < stop))
    return gaps.select(
        "first_line", explode(sequence(start, stop - 1)).alias("line_no")
    )
