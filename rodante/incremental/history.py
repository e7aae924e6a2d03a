"""Record change history: SCD Type 2 validity periods and field-level diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, struct

from rodante.incremental.current_records import get_latest_versions
from rodante.operators.dimension import POSITION
from rodante.operators.lookup import lookup
from rodante.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    row_number,
)
from rodante.operators.rows import union_all
from rodante.operators.sizing import materialize
from rodante.registry.fields import RECORD_CONTENT_FIELDS
from rodante.registry.readings import cleaned, raw, reading, parse_fields

HISTORY_TABLE = "REGISTRATION_HISTORY"
TRACKED_FIELDS = ("canton", "tipo_servicio", "tipo_persona")


def build_scd2_history(
    deliveries: Sequence[DataFrame], tracked_fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a record's cleaned `tracked_fields` change.

    Versions are ordered by `received_at`, so a late-arriving correction may split an existing one.
    For rows with the same timestamp, only the last delivered is kept. `valid_to` is exclusive.
    """
    tracked_columns = {name: cleaned(name) for name in tracked_fields}
    records = union_all(
        parse_fields(
            df,
            "record_code",
            "received_at",
            POSITION,
            delivery=lit(delivery),
            **tracked_columns,
        )
        for delivery, df in enumerate(deliveries, start=1)
    ).where(col("record_code").isNotNull())

    received_at = col("received_at")
    state = struct(*tracked_fields)
    versions = (
        OrderedGroups.of(
            records, ["record_code"], ["received_at", "delivery", POSITION]
        )
        .with_columns(next_received_at=next_non_null(received_at))
        .where(~received_at.eqNullSafe(col("next_received_at")))
        .with_columns(previous_state=previous_non_null(state))
        .where(~state.eqNullSafe(col("previous_state")))
        .with_columns(version_no=row_number(), valid_to=next_non_null(received_at))
    )
    return versions.frame.select(
        "record_code",
        col("version_no").cast("int"),
        *tracked_fields,
        received_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def find_changed_fields(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per field that differs between a record's latest existing and latest incoming versions.

    Existing rows are filtered to the incoming record codes before the shuffle.
    """

    def get_latest_content(df: DataFrame, alias: str) -> DataFrame:
        return get_latest_versions(df, 0).select(
            "record_code", array(*map(raw, RECORD_CONTENT_FIELDS)).alias(alias)
        )

    new = materialize(get_latest_content(incoming_df, "new"))
    keyed_df = existing_df.withColumn("record_code", reading("record_code"))
    old = get_latest_content(
        lookup(keyed_df, new.select("record_code"), ["record_code"], "left_semi"), "old"
    )
    fields = arrays_zip(lit(list(RECORD_CONTENT_FIELDS)), "old", "new")
    return (
        old.join(new.frame, "record_code")
        .select(
            "record_code", inline(fields).alias("field_name", "old_value", "new_value")
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )
