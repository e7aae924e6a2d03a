"""Run audits and repairs on a data directory. Without a `target`, writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from rodante.operators.dimension import POSITION
from rodante.operators.rows import concatenate
from rodante.plans.star import VEHICULO, load_star
from rodante.quality import (
    conflicts,
    dictionary_checks,
    load_losses,
    profiles,
    repairs,
    star_checks,
)
from rodante.registry import tables
from rodante.session import new_scratch_path
from rodante.sources.tables import replace_table, table_location


def _store(df: DataFrame, target: str | None, table_name: str) -> DataFrame:
    return replace_table(
        df,
        table_location(
            target or new_scratch_path(df.sparkSession, "audit"), table_name
        ),
    ).frame


def fact_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the full rows that the fact load drops, and return the fields that caused the rejection."""
    rejects_df = load_losses.rejected_rows(tables.registrations(spark, data_dir))
    stored_df = _store(rejects_df, target, load_losses.REJECTS_TABLE)
    return stored_df.select(
        POSITION, *load_losses.lookup_failure_flags(), "pais", "canton", "fecha_proceso"
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and fact table row counts per province."""
    return load_losses.reconcile_row_counts(tables.registrations(spark, data_dir))


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cantons whose whitespace-padded variants would drop or duplicate fact rows."""
    return load_losses.padded_cantons(tables.registrations(spark, data_dir))


def star_integrity_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema, then check the integrity of the stored keys, members and facts."""
    star = load_star(
        tables.registrations(spark, data_dir),
        target or new_scratch_path(spark, "warehouse"),
    )
    return star_checks.check_integrity(star)


def key_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old vehicle keys to those a full refresh would assign with the second delivery ordered first."""
    registrations_df = tables.registrations(spark, data_dir)
    reordered_df = concatenate(
        [tables.read_updates(spark, data_dir), registrations_df], POSITION
    )
    return star_checks.compute_key_drift(registrations_df, reordered_df, VEHICULO)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 20 source fields."""
    return profiles.profile_columns(tables.registrations(spark, data_dir))


def csv_null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null tokens and their near matches that are not read as null."""
    return profiles.audit_null_tokens(tables.registrations(spark, data_dir))


def cleaning_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that multiple raw spellings normalize to."""
    return profiles.audit_merged_spellings(tables.registrations(spark, data_dir))


def number_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the appraisal and displacement formats that fail numeric parsing."""
    return profiles.audit_unparseable_numbers(tables.registrations(spark, data_dir))


def date_ambiguity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that parse differently as month-first and day-first."""
    return profiles.audit_date_ambiguity(tables.registrations(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the second delivery's value distributions with the first's."""
    return profiles.compute_distribution_drift(
        tables.registrations(spark, data_dir), tables.read_updates(spark, data_dir)
    )


def field_rule_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all violations of the data dictionary's format and length constraints to a table."""
    rules = dictionary_checks.parse_field_rules(
        tables.read(spark, data_dir, "field_sheet")
    )
    violations_df = dictionary_checks.rule_violations(
        tables.registrations(spark, data_dir), rules
    )
    return _store(violations_df, target, dictionary_checks.VIOLATIONS_TABLE)


def code_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source codes missing from their code list."""
    return dictionary_checks.unlisted_codes(
        tables.registrations(spark, data_dir), tables.read_sheets(spark, data_dir)
    )


def province_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each canton code starts with the province code given in the canton list."""
    canton_sheet = tables.read(spark, data_dir, "canton_fuel_sheet")
    return dictionary_checks.compare_province_rule(
        tables.registrations(spark, data_dir), canton_sheet
    )


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record codes and distinguish resends from conflicting versions."""
    return conflicts.duplicate_records(tables.registrations(spark, data_dir))


def category_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcategory codes that map to multiple vehicles."""
    return conflicts.category_conflicts(tables.registrations(spark, data_dir))


def appraisal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag appraisals far from their subcategory's median, such as those with a misplaced decimal point."""
    return conflicts.outlying_appraisals(tables.registrations(spark, data_dir))


def ambiguous_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous registration dates using the received date."""
    return repairs.resolve_ambiguous_dates(
        tables.require_received_at(tables.registrations(spark, data_dir))
    )


def free_form_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registration and purchase dates in any common format, such as `20240305` or `5-Mar-2024`."""
    return repairs.parse_free_form_dates(tables.registrations(spark, data_dir))


def free_form_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover appraisals and displacements written with decimal commas, thousands separators, currency or units."""
    return repairs.recover_numbers(tables.registrations(spark, data_dir))


def canton_zero_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing leading zeros in canton codes and report the corrected province for each row."""
    canton_sheet = tables.read(spark, data_dir, "canton_fuel_sheet")
    return repairs.restore_canton_zeros(
        tables.registrations(spark, data_dir), canton_sheet
    )


def appraisal_as_of_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing appraisals within each subcategory."""
    return repairs.fill_appraisals_as_of(
        tables.require_received_at(tables.registrations(spark, data_dir))
    )
