"""Load and apply the registry's published data dictionary, a CSV export with title rows above its header."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, when

from rodante.errors import require_columns
from rodante.functions.codes import decode
from rodante.functions.text import strip_accents
from rodante.operators.rows import first_per_key
from rodante.operators.sizing import materialize, create_local_dataframe
from rodante.quality.dictionary_checks import VIOLATIONS, FieldRule
from rodante.registry.fields import EXPORT_LAYOUT, FIELDS
from rodante.registry.readings import cleaned, number, raw
from rodante.sources.ordered_csv import CsvFiles
from rodante.sources.tables import read_table, replace_table, table_location

log = logging.getLogger(__name__)

RULES_TABLE = "FIELD_RULES"
GAPS_TABLE = "DICTIONARY_GAPS"

# The dictionary's headers for a field's name, format and length bounds.
COLUMNS = {
    "name": "Nombre de la variable",
    "format": "Formato del dato",
    "min_length": "Valor mínimo",
    "max_length": "Valor máximo",
}
# Date fields are declared as numeric, so only this name suffix identifies them.
_DATE_FORMAT_MARKER = "(DD/MM/AA)"
_FORMAT_BY_TYPE = {"number": "NUMERO", "date": "FECHA"}


def load_dictionary(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Create or replace the rules table from each field's first dictionary record, and return it.

    Also write a gaps table listing names that match no field header and fields without a rule.
    """
    files = CsvFiles(spark, path, ";", header_with=COLUMNS["name"])
    headers = [header.strip() for header in files.headers]
    require_columns(headers, COLUMNS.values())
    name = cleaned("name")
    value_type = (
        when(name.endswith(_DATE_FORMAT_MARKER), "date")
        .when(strip_accents(cleaned("format")) == "NUMERICO", "number")
        .otherwise("text")
    )
    records_df = files.columns(
        "position",
        **{column: headers.index(header) for column, header in COLUMNS.items()},
    )
    entries_df = records_df.where(name != "").select(
        "position",
        "name",
        decode(name, EXPORT_LAYOUT.field_by_header).alias("field_name"),
        value_type.alias("value_type"),
        *[number(bound).alias(bound) for bound in ("min_length", "max_length")],
    )
    entries_df = materialize(entries_df).frame
    rules_df = first_per_key(
        entries_df.where("field_name IS NOT NULL"), ["field_name"], ["position"]
    )
    stored_df = replace_table(
        rules_df.drop("position", "name"), table_location(warehouse, RULES_TABLE)
    ).frame

    unknown_df = (
        entries_df.where("field_name IS NULL")
        .selectExpr("'unknown_name' AS gap", "name")
        .distinct()
    )
    fields_df = create_local_dataframe(
        spark, [("no_rule", field) for field in FIELDS], "gap string, field_name string"
    )
    missing_rules_df = fields_df.join(stored_df, "field_name", "left_anti").select(
        "gap", "field_name"
    )
    if gap_count := replace_table(
        unknown_df.union(missing_rules_df), table_location(warehouse, GAPS_TABLE)
    ).row_count:
        log.warning(
            "the dictionary and the fields differ in %d names; see the table %s",
            gap_count,
            GAPS_TABLE,
        )
    return stored_df


def read_rules(spark: SparkSession, warehouse: str) -> dict[str, FieldRule]:
    """Read the rules written by `load_dictionary` for use in `rule_violations`. There is at most one per field."""
    return {
        row.field_name: FieldRule(
            _FORMAT_BY_TYPE.get(row.value_type), row.min_length, row.max_length
        )
        for row in read_table(spark, table_location(warehouse, RULES_TABLE)).collect()
    }


def count_rule_violations(df: DataFrame, rules: Mapping[str, FieldRule]) -> DataFrame:
    """Count the non-null values checked and the invalid values for each rule in a single scan."""
    if not rules:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "field_name string, checked_values bigint, bad_values bigint",
        )
    checks = [rule.breaches(field).alias(field) for field, rule in rules.items()]
    checked_df = df.unpivot([], checks, "field_name", "checked").select(
        "field_name", "checked.*"
    )
    return (
        checked_df.where(raw("raw_value").isNotNull())
        .groupBy("field_name")
        .agg(
            count("*").alias("checked_values"),
            count_if(expr(" OR ".join(VIOLATIONS))).alias("bad_values"),
        )
    )


def apply_dictionary(df: DataFrame, path: str, warehouse: str) -> DataFrame:
    """Load a dictionary's rules and return each with its counts of checked and invalid values in `df`."""
    rules_df = load_dictionary(df.sparkSession, path, warehouse)
    counts_df = count_rule_violations(df, read_rules(df.sparkSession, warehouse))
    return rules_df.join(counts_df, "field_name", "left").fillna(
        0, counts_df.columns[1:]
    )
