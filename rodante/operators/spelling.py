"""Fuzzy string matching by edit distance, using equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
)

from rodante.functions.text import fingerprint
from rodante.operators.lookup import lookup

# Long names are compared in chunks of this many characters.
_CHUNK_LENGTH = 64


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _segment(text_col: str, num_segments: int, offset: Column) -> Column:
    """Extract segment number `_segment` of a string of `_length` characters, shifted by `offset`."""
    start = floor(col("_segment") * col("_length") / num_segments)
    end = floor((col("_segment") + 1) * col("_length") / num_segments)
    substring = substr(
        col(text_col), (start + offset + 1).cast("int"), (end - start).cast("int")
    )
    return when((start + offset >= 0) & (end + offset <= length(text_col)), substring)


def edit_distance_join(
    df: DataFrame, text_col: str, words_df: DataFrame, word_col: str, max_distance: int
) -> DataFrame:
    """Join each distinct row of `df` to every word within `max_distance` of `text_col`, adding `edit_distance`.

    Each word is split into `max_distance` + 1 segments. The allowed edits cannot affect them all, so a
    match contains one segment unchanged, shifted by at most `max_distance` positions (Li, Deng, Wang
    and Feng, "Pass-Join", VLDB 2012). Levenshtein distance is only computed for these candidates.
    """
    num_segments = max_distance + 1
    index_df = (
        words_df.select(word_col, length(word_col).alias("_length"))
        .withColumn("_segment", _explode_range(0, max_distance))
        .withColumn("_piece", _segment(word_col, num_segments, lit(0)))
    )
    probes_df = (
        df.withColumn(
            "_length",
            _explode_range(
                length(text_col) - max_distance, length(text_col) + max_distance
            ),
        )
        .withColumn("_segment", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-col("_segment"), col("_segment")))
        .withColumn("_piece", _segment(text_col, num_segments, col("_shift")))
        .where(col("_piece").isNotNull())
    )
    return (
        lookup(probes_df, index_df, ["_length", "_segment", "_piece"], "inner")
        .select(
            *df.columns,
            word_col,
            levenshtein(text_col, word_col, max_distance).alias("edit_distance")
        )
        .where(col("edit_distance") >= 0)
        .distinct()
    )


def _split_into_chunks(
    df: DataFrame, node_col: str, name_col: str, within: Sequence[str]
) -> DataFrame:
    """Split each name into chunks, each with a fingerprint of the rest of the name as its `_context`.

    Two names one edit apart differ in a single chunk of the longer one. Each name is therefore split
    twice: as the longer of a pair (`_short` 0), and as the shorter (`_short` 1), whose chunk has
    one character fewer. This keeps the cost for long names well below quadratic.
    """
    text, start = col(name_col), col("_start")
    width = _CHUNK_LENGTH - col("_short")
    return (
        df.withColumn("_short", _explode_range(0, 1))
        .withColumn(
            "_start", explode(sequence(lit(0), length(text), lit(_CHUNK_LENGTH)))
        )
        .select(
            col(node_col).alias("a"),
            "_short",
            substr(text, start + 1, width).alias("_stretch"),
            fingerprint(
                *within, left(text, start), substr(text, start + width + 1)
            ).alias("_context"),
        )
    )


def single_edit_edges(
    df: DataFrame, node_col: str, name_col: str, within: Sequence[str]
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct names that differ by one non-digit character.

    Each name is expanded into patterns with a wildcard that replaces one non-digit character or is
    inserted at any position. Two names are one insertion, deletion or substitution apart if and only
    if they share a pattern. Names sharing a pattern differ only at the wildcard, so there is at most
    one per character, and each is linked to the smallest node id rather than to all the others.
    """
    chunk = col("_stretch")
    wildcard_pos = col("_hole")
    is_insertion = col("_short") == 1
    patterns_df = (
        _split_into_chunks(df, node_col, name_col, within)
        .withColumn("_hole", _explode_range(0, length(chunk)))
        .where(is_insertion | substr(chunk, wildcard_pos + 1, lit(1)).rlike("[^0-9]"))
        .select(
            "a",
            "_context",
            left(chunk, wildcard_pos).alias("_before"),
            substr(chunk, wildcard_pos + 2 - col("_short")).alias("_after"),
        )
    )
    min_node = F.min("a").over(Window.partitionBy("_context", "_before", "_after"))
    return patterns_df.select("a", min_node.alias("b")).where(col("a") != col("b"))
