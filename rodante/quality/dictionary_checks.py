"""Validate source values against the data dictionary and its code lists."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, when

from rodante.functions.codes import decode
from rodante.functions.text import is_null_token, all_non_empty
from rodante.ingest.code_lists import CODE_LISTS, deduplicate_sheet, combine_code_lists
from rodante.operators.dimension import FIRST_POSITION, POSITION, first_occurrences
from rodante.operators.lookup import lookup
from rodante.operators.rows import cells
from rodante.registry.fields import FIELDS
from rodante.registry.readings import (
    cleaned,
    day_first,
    number,
    province_code,
    raw,
    stripped,
    parse_fields,
)

VIOLATIONS_TABLE = "FIELD_VIOLATIONS"
VIOLATIONS = ("too_short", "too_long", "not_number", "not_date")


class FieldRule(NamedTuple):
    """A field's format and length constraints from the data dictionary. None means unconstrained."""

    formato: str | None = None
    shortest: float | None = None
    longest: float | None = None

    def breaches(self, field: str) -> Column:
        """Return a struct of the field's `raw_value` and a boolean flag for each of `VIOLATIONS`."""
        length = F.length(field)
        no_violation = lit(False)
        checks = (
            no_violation if self.shortest is None else length < self.shortest,
            no_violation if self.longest is None else length > self.longest,
            number(field).isNull() if self.formato == "NUMERO" else no_violation,
            day_first(field).isNull() if self.formato == "FECHA" else no_violation,
        )
        flags = [check.alias(name) for name, check in zip(VIOLATIONS, checks)]
        return struct(col(field).alias("raw_value"), *flags)


def parse_field_rules(field_sheet: DataFrame) -> dict[str, FieldRule]:
    """Return a rule for each of the 20 fields, taken from its first matching row in the sheet."""
    rule_cols = {
        "formato": cleaned("formato"),
        "shortest": number("longitud_min"),
        "longest": number("longitud_max"),
    }
    entries_df = deduplicate_sheet(field_sheet, "campo", "campo", **rule_cols)
    rule_rows = entries_df.where(
        col("campo").isin([name.upper() for name in FIELDS])
    ).collect()
    rules_by_field = {
        row.campo: FieldRule(row.formato, row.shortest, row.longest)
        for row in rule_rows
    }
    return {name: rules_by_field.get(name.upper(), FieldRule()) for name in FIELDS}


def rule_violations(df: DataFrame, rules: Mapping[str, FieldRule]) -> DataFrame:
    """Return one row per rule violation for each non-null value. Requires no shuffle."""
    checks = [rule.breaches(name).alias(name) for name, rule in rules.items()]
    violation = explode(array(*[when(col(name), name) for name in VIOLATIONS]))
    return (
        df.unpivot(POSITION, checks, "field_name", "checked")
        .select(POSITION, "field_name", "checked.*")
        .where(expr(" OR ".join(VIOLATIONS)) & ~is_null_token(col("raw_value")))
        .select(POSITION, "field_name", violation.alias("violation"), "raw_value")
        .where(col("violation").isNotNull())
    )


def unlisted_codes(df: DataFrame, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Find source codes missing from their code list, with their row count and first position."""
    field_by_list = {code_list.name: code_list.field for code_list in CODE_LISTS}
    listed_df = combine_code_lists(sheets).select(
        decode(col("list_name"), field_by_list).alias("field_name"), "code"
    )
    values_df = cells(df, list(field_by_list.values()), keep=[POSITION])
    counts_df = first_occurrences(
        values_df, ["field_name", "value"], count("*").alias("row_count")
    )
    source_codes_df = parse_fields(
        counts_df, "field_name", "row_count", FIRST_POSITION, code=cleaned("value")
    )
    return (
        lookup(
            source_codes_df.where(all_non_empty("code")),
            listed_df,
            ["field_name", "code"],
            "left_anti",
        )
        .groupBy("field_name", "code")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(FIRST_POSITION).alias(FIRST_POSITION),
        )
    )


def compare_province_rule(df: DataFrame, canton_sheet: DataFrame) -> DataFrame:
    """Check whether each source canton's two-character prefix matches its province code in the dictionary."""
    counts_df = df.groupBy("canton").agg(count("*").alias("row_count"))
    cantons_df = (
        parse_fields(counts_df, "row_count", canton=cleaned("canton"))
        .where(all_non_empty("canton"))
        .groupBy("canton")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("rule_code", province_code(col("canton")))
    )
    entries_df = deduplicate_sheet(
        canton_sheet,
        "codigo",
        "canton",
        canton_name=raw("descripcion"),
        listed_code=stripped("provincia"),
    )
    verdict = (
        when(col("rec_no").isNull(), "unlisted")
        .when(~all_non_empty("listed_code"), "no_province")
        .when(col("listed_code") == col("rule_code"), "agrees")
        .otherwise("differs")
    )
    return lookup(cantons_df, entries_df, ["canton"]).select(
        "canton",
        "canton_name",
        "rule_code",
        "listed_code",
        verdict.alias("verdict"),
        "row_count",
    )
