"""Stable catalog views over the published star schema, switched to a new version in a single statement.

The `PUBLISHED_STAR` view is a union of the five tables from one refresh, and each per-table view filters
it by table name. Spark prunes the other four branches, so a view costs the same to query as its table.
"""

from pyspark.sql import SparkSession

from rodante.plans.star import StoredTables
from rodante.sources.files import Location

POINTER_VIEW = "PUBLISHED_STAR"


def publish_views(
    spark: SparkSession, schema: str, slot_dir: str, star_tables: StoredTables
) -> None:
    """Point the views in a catalog `schema` at the tables in `slot_dir`. Readers never see a mix of versions."""
    column_types = {
        column: dtype
        for table in star_tables.values()
        for column, dtype in table.frame.dtypes
    }
    escaped_dir = Location(spark, slot_dir).qualified().replace("`", "``")
    pointer_view = f"{schema}.{POINTER_VIEW}"

    def build_union_branch(name: str) -> str:
        table_columns = star_tables[name].frame.columns
        select_exprs = [
            column if column in table_columns else f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        ]
        return f"SELECT '{name}' AS table_name, {', '.join(select_exprs)} FROM parquet.`{escaped_dir}/{name}`"

    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])
    # Replacing a view briefly drops it, so once the pointer view exists, alter it and leave the others unchanged.
    pointer_ddl = table_view_ddl = "CREATE OR REPLACE VIEW"
    if spark.catalog.tableExists(pointer_view):
        pointer_ddl = "ALTER VIEW"
        table_view_ddl = "CREATE VIEW IF NOT EXISTS"
    spark.sql(
        f"{pointer_ddl} IDENTIFIER(?) AS {' UNION ALL '.join(map(build_union_branch, star_tables))}",
        [pointer_view],
    )
    for name, table in star_tables.items():
        view_query = f"SELECT {', '.join(table.frame.columns)} FROM {pointer_view} WHERE table_name = '{name}'"
        spark.sql(
            f"{table_view_ddl} IDENTIFIER(?) AS {view_query}", [f"{schema}.{name}"]
        )
