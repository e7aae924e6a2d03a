"""Daily full refresh: rebuild the star schema and publish it atomically.

Surrogate keys are reassigned on every run, so an old fact table must never be joined to new
dimensions. Each target therefore has two slots (blue/green). A run writes to the inactive slot,
records each completed table in the journal, and switches readers over with its final journal entry.
"""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rodante.errors import NothingStoredError, require_columns
from rodante.ingest.code_lists import read_brand_list
from rodante.ingest.exports import (
    QUARANTINE_TABLE,
    UNUSABLE_FILES_TABLE,
    Delivery,
    read_export,
)
from rodante.operators.dimension import POSITION
from rodante.operators.rows import concatenate
from rodante.operators.sizing import Measured, create_local_dataframe
from rodante.plans.star import (
    FACT,
    STAGING,
    TABLES,
    Mode,
    StoredTables,
    build_fact,
    stage,
)
from rodante.plans.views import publish_views
from rodante.registry.fields import EXPORT_LAYOUT, REQUIRED_FIELDS
from rodante.session import (
    map_concurrently,
    limit_codegen_method_size,
    run_concurrently,
)
from rodante.sources.deliveries import classify_lines, parse_file_headers, read_lines
from rodante.sources.files import digest, list_files
from rodante.sources.journal import (
    Journal,
    State,
    get_table_metadata,
    alternate_slot,
    read_table_from_metadata,
)
from rodante.sources.lease import exclusive_lease
from rodante.sources.ordered_csv import CsvFiles
from rodante.sources.tables import replace_table

log = logging.getLogger(__name__)

RETRIES_PER_TABLE = 1
FILES_TABLE = "DELIVERED_FILES"
LINES_TABLE = "DELIVERED_LINES"


@dataclass(frozen=True)
class Source:
    """Input to a refresh: either rows ordered by `row_ord` or the raw lines of a delivery.

    The `fingerprint` changes whenever the source does, so a restarted run can tell whether its
    completed tables are still valid. A source without a fingerprint is always loaded from scratch.
    """

    rows: DataFrame
    fingerprint: str | None = None

    @classmethod
    def csv(cls, spark: SparkSession, path: str, **options) -> "Source":
        """Read an export from a CSV file or a folder of files with the same header. See `CsvFiles` for options."""
        files = CsvFiles(spark, path, **options)
        return cls(read_export(files), digest(files.listing, sorted(options.items())))

    @classmethod
    def parquet(cls, spark: SparkSession, *paths: str) -> "Source":
        """Read Parquet registration tables and concatenate them in the given order."""
        dfs = [spark.read.parquet(path) for path in paths]
        for df in dfs:
            require_columns(df.columns, [POSITION, *REQUIRED_FIELDS])
        return cls(
            concatenate(dfs, POSITION),
            digest(*[list_files(spark, path) for path in paths]),
        )

    @classmethod
    def mixed_files(cls, spark: SparkSession, folder: str) -> "Source":
        """Read raw lines from a folder of files in mixed CSV dialects."""
        return cls(read_lines(spark, folder), digest(list_files(spark, folder)))

    @classmethod
    def stored_lines(cls, spark: SparkSession, path: str) -> "Source":
        """Read raw lines from a Parquet table with `line_id`, `file_name` and `line_text` columns."""
        return cls(spark.read.parquet(path), digest(list_files(spark, path)))


class _RefreshRun:
    """A single refresh of a target. Resumes an unfinished run if the source and options match."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        source: Source,
        mode: Mode,
        day_first: bool,
        views: str | None,
    ):
        self._spark = spark
        self._target = target
        self._mode = mode
        self._journal = Journal(spark, target)
        self._journal_lock = threading.Lock()
        state = self._journal.state()
        self._published = state.get("published")
        self._views = views or (self._published or {}).get("views")
        if self._published:
            # A crash just after publishing leaves the views pointing at the slot this run will overwrite.
            self._point_views()
        self._run = {
            "slot": alternate_slot(self._published and self._published["slot"]),
            "source": source.fingerprint,
            "mode": mode.value,
            "day_first": day_first,
        }
        unfinished_run = state.get("unfinished")
        can_resume = (
            unfinished_run
            and self._run["source"]
            and self._run.items() <= unfinished_run.items()
        )
        self._finished = dict(unfinished_run["tables"]) if can_resume else {}
        if unfinished_run and not can_resume:
            # Invalidate the unfinished run's tables in the journal before overwriting them.
            self._record_progress()

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> Measured:
        """Build and write a table for this run, or reuse it if it is already complete."""
        location = f"{self._target}/{self._run['slot']}/{name}"
        if name in self._finished:
            log.info("reusing %s from the unfinished run", name)
            return read_table_from_metadata(self._spark, self._finished[name], location)
        stored_table = _with_retry(name, lambda: replace_table(build_fn(), location))
        with self._journal_lock:
            self._finished[name] = get_table_metadata(stored_table)
            self._record_progress()
        return stored_table

    def build_star(
        self, staging_table: Measured, stop_after_dimensions: bool
    ) -> DataFrame:
        """Build the five tables from staging, publish all of the run's tables, and return row counts."""
        dimensions = self._mode.dimensions
        dim_tables = map_concurrently(
            self._spark,
            lambda dim: self.table(dim.name, lambda: dim.build(staging_table.frame)),
            dimensions,
        )
        star_tables = {
            dimension.name: table for dimension, table in zip(dimensions, dim_tables)
        }
        if not stop_after_dimensions:
            star_tables[FACT] = self.table(
                FACT, lambda: build_fact(staging_table.frame, star_tables, self._mode)
            )
            self._journal.record(
                {
                    "published": {
                        **self._run,
                        "tables": self._finished,
                        "views": self._views,
                    }
                }
            )
            self._point_views()
        row_counts = [
            (name, table.row_count)
            for name, table in {"SOURCE": staging_table, **star_tables}.items()
        ]
        return create_local_dataframe(
            self._spark, row_counts, "table_name string, row_count bigint"
        )

    def _point_views(self) -> None:
        if self._views:
            slot_dir = f"{self._target}/{_read_published_run(self._spark, self._target)['slot']}"
            publish_views(
                self._spark,
                self._views,
                slot_dir,
                read_published_star(self._spark, self._target),
            )

    def _record_progress(self) -> None:
        progress = {**self._run, "tables": self._finished}
        self._journal.record({"published": self._published, "unfinished": progress})


def _with_retry(name: str, write_fn: Callable[[], Measured]) -> Measured:
    for _ in range(RETRIES_PER_TABLE):
        try:
            return write_fn()
        except Exception:
            log.warning("building %s failed; trying again", name, exc_info=True)
    return write_fn()


def _check_brand_list(spark: SparkSession, path: str) -> None:
    try:
        log.info("the brand list has %d rows", read_brand_list(spark, path).count())
    except Exception:
        log.warning(
            "the brand list %s is unreadable; going on without it", path, exc_info=True
        )


def refresh_star(
    spark: SparkSession,
    source: Source | str,
    target: str,
    mode: Mode | str = Mode.RAW,
    day_first: bool = False,
    brand_list: str | None = None,
    stop_after_dimensions: bool = False,
    views: str | None = None,
) -> DataFrame:
    """Rebuild the star schema at `target` and return row counts for the source and each table.

    The source is parsed once, into a staging table. A missing source or column, or a corrupt CSV file,
    fails before anything is written. A concurrent refresh of the same target raises `TargetBusyError`.
    To resume an interrupted run, call this again: completed tables are reused.

    Args:
        source: a `Source`, or the path of a comma-separated export.
        mode: how source rows are matched to dimension members; see `Mode`.
        day_first: parse `05/03/24` as 5 March, per the registry documentation, instead of 3 May.
        brand_list: path to the delivery's optional brand list. A warning is logged if it is
            missing or unreadable; the five tables don't depend on it.
        stop_after_dimensions: leave the run unfinished, for instance to inspect new dimensions
            before the fact table is built. Readers still see the previously published version.
        views: a catalog schema whose views are updated on this and later refreshes; see `publish_views`.
    """
    source = Source.csv(spark, source) if isinstance(source, str) else source
    staged_df = stage(source.rows, day_first)
    if brand_list is not None:
        _check_brand_list(spark, brand_list)

    with exclusive_lease(spark, target), limit_codegen_method_size(spark):
        run = _RefreshRun(spark, target, source, Mode(mode), day_first, views)
        return run.build_star(
            run.table(STAGING, lambda: staged_df), stop_after_dimensions
        )


def refresh_from_delivery(
    lines: Source,
    target: str,
    mode: Mode | str = Mode.RAW,
    day_first: bool = False,
    stop_after_dimensions: bool = False,
    views: str | None = None,
) -> DataFrame:
    """Like `refresh_star`, but for raw lines from files in mixed CSV dialects. Each line is tokenized once.

    Unusable files and invalid lines are excluded from the load. Their reports and the list of
    input files are published together with the star schema; see `read_published_star`.
    """
    spark = lines.rows.sparkSession
    with exclusive_lease(spark, target), limit_codegen_method_size(spark):
        run = _RefreshRun(spark, target, lines, Mode(mode), day_first, views)
        headers = run.table(
            FILES_TABLE, lambda: parse_file_headers(lines.rows, EXPORT_LAYOUT)
        )
        classified_lines = run.table(
            LINES_TABLE, lambda: classify_lines(lines.rows, headers, EXPORT_LAYOUT)
        )
        delivery = Delivery(headers, classified_lines.frame)
        records_df = delivery.records().withColumnRenamed("line_id", POSITION)
        staging_table, quarantine_table, _ = run_concurrently(
            spark,
            lambda: run.table(STAGING, lambda: stage(records_df, day_first)),
            lambda: run.table(QUARANTINE_TABLE, delivery.bad_lines),
            lambda: run.table(UNUSABLE_FILES_TABLE, delivery.unusable_files),
        )
        if quarantine_table.row_count:
            log.warning(
                "%d lines cannot be loaded; see the table %s",
                quarantine_table.row_count,
                QUARANTINE_TABLE,
            )
        return run.build_star(staging_table, stop_after_dimensions)


def _read_published_run(spark: SparkSession, target: str) -> State:
    run = Journal(spark, target).state().get("published")
    if run is None:
        raise NothingStoredError(f"no refresh of {target} has finished")
    return run


def read_published_star(
    spark: SparkSession, target: str, also: Sequence[str] = ()
) -> StoredTables:
    """Read the five tables from the last completed refresh, plus any report tables named in `also`.

    The tables remain readable throughout the next refresh.
    """
    run = _read_published_run(spark, target)
    slot_dir = f"{target}/{run['slot']}"
    return {
        name: read_table_from_metadata(spark, run["tables"][name], f"{slot_dir}/{name}")
        for name in (*TABLES, *also)
    }
