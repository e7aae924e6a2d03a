"""Run the vehicle-registration warehouse's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rodante.catalog import jobs
from rodante.errors import (
    DamagedSourceError,
    LoadConflictError,
    MissingColumnsError,
    NothingStoredError,
    TargetBusyError,
)
from rodante.incremental.current_records import RevertibleRecords
from rodante.ingest.exports import import_export
from rodante.plans.export import export_by_province
from rodante.plans.refresh import (
    Source,
    read_published_star,
    refresh_from_delivery,
    refresh_star,
)
from rodante.plans.star import Mode
from rodante.quality.published_dictionary import apply_dictionary
from rodante.quality.star_checks import check_integrity, compare_stars
from rodante.registry import tables
from rodante.session import build_session
from rodante.sources.ledger import Ledger
from rodante.sources.tables import WriteMode, read_table, write_table
from rodante.streaming import loads, matches, monitors
from rodante.streaming.job import registration_stream

log = logging.getLogger(__name__)

# Failures that the message explains, so that a stack trace would only bury it.
_USER_FACING_ERRORS = (
    AnalysisException,
    DamagedSourceError,
    FileExistsError,
    LoadConflictError,
    MissingColumnsError,
    NothingStoredError,
    TargetBusyError,
)

STREAM_JOBS = {
    "csv_ingest": loads.CsvIngest,
    "star_load": loads.StarLoad,
    "current_records": loads.CorrectionFeed,
    "daily_province_totals": monitors.DailyProvinceTotals,
    "reject_monitor": monitors.RejectMonitor,
    "canton_sessions": monitors.CantonSessions,
    "deduplicate": matches.Deduplication,
    "correction_match": matches.CorrectionMatch,
}


def _show(rows: DataFrame) -> None:
    rows.show(30, truncate=40)


def _list(_: argparse.Namespace) -> bool:
    """List the jobs that `run` knows."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return True


def _run(options: argparse.Namespace) -> bool:
    """Run one job on a data folder, and show or store its result."""
    job = jobs()[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        log.error(
            "%s stores no tables of its own; use --output to keep its result",
            options.job,
        )
        return False
    result = job(build_session(), options.data_dir, *filter(None, [options.target]))
    if options.output:
        return write_table(result, options.output, options.write_mode)
    _show(result)
    return True


def _csv_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.format == "parquet":
        return Source.parquet(spark, options.source)
    return Source.csv(spark, options.source, separator=options.separator)


def _refresh(options: argparse.Namespace) -> bool:
    """Rebuild and publish the star. Run the same command again to resume after a failure."""
    spark = build_session()
    how = {"mode": options.mode, "day_first": options.day_first, "views": options.views}
    if options.format == "mixed":
        report = refresh_from_delivery(
            Source.mixed_files(spark, options.source), options.target, **how
        )
    else:
        report = refresh_star(
            spark,
            _csv_source(spark, options),
            options.target,
            brand_list=options.brand_list,
            **how,
        )
    _show(report)
    return True


def _import(options: argparse.Namespace) -> bool:
    """Turn a CSV export into the registrations of a data folder, for `run`."""
    import_export(build_session(), options.export, options.data_dir, options.separator)
    return True


def _validate(options: argparse.Namespace) -> bool:
    """Store the rules of the published data dictionary, and count a data folder's breaches of each."""
    _show(
        apply_dictionary(
            tables.registrations(build_session(), options.data_dir),
            options.dictionary,
            options.target,
        )
    )
    return True


def _merge(options: argparse.Namespace) -> bool:
    """Merge a Parquet delivery into current records from which it can later be withdrawn."""
    spark = build_session()
    load = RevertibleRecords(spark, options.target).merge(
        tables.require_received_at(read_table(spark, options.delivery))
    )
    print(f"delivery {load.delivery}")
    return True


def _withdraw(options: argparse.Namespace) -> bool:
    """Back a delivery out of the current records that `merge` keeps."""
    RevertibleRecords(build_session(), options.target).withdraw(options.delivery)
    return True


def _loads(options: argparse.Namespace) -> bool:
    """List the deliveries, streams and withdrawals of an incrementally loaded target, latest first."""
    Ledger(build_session(), options.target).log().orderBy("load", ascending=False).show(
        30, truncate=False
    )
    return True


def _compare(options: argparse.Namespace) -> bool:
    """Show the facts in which two published stars differ. Fails if there are any."""
    differences = compare_stars(
        build_session(), options.old_target, options.new_target
    ).take(30)
    for difference in differences:
        print(difference.asDict())
    return not differences


def _check(options: argparse.Namespace) -> bool:
    """Check the published star. Fails if keys have gaps or facts lack their members."""
    report = check_integrity(
        read_published_star(build_session(), options.target)
    ).collect()
    for dimension in report:
        print(dimension.asDict())
    return all(
        row.orphan_facts == 0 and row.max_key == row.member_count for row in report
    )


def _export(options: argparse.Namespace) -> bool:
    """Export the published star as wide CSV files, a folder per province."""
    export_by_province(
        read_published_star(build_session(), options.target), options.folder
    )
    return True


def _stream(options: argparse.Namespace) -> bool:
    """Run a streaming job on the files that land in a folder."""
    kind = STREAM_JOBS[options.job]
    inboxes = 2 if kind is matches.CorrectionMatch else 1
    if len(options.inbox) != inboxes:
        log.error("%s watches %d folder(s)", options.job, inboxes)
        return False
    spark = build_session()
    watch = loads.line_stream if kind is loads.CsvIngest else registration_stream
    streams = [watch(spark, inbox, options.files_per_batch) for inbox in options.inbox]
    kind(spark, options.target).start(*streams, every=options.every).awaitTermination()
    return True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rodante", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in arguments:
            added.add_argument(name)
        return added

    command(_list)

    run = command(_run)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--target", help="where the job keeps the tables that it builds")
    run.add_argument(
        "--output", help="a Parquet folder or table:schema.name for the result"
    )
    run.add_argument(
        "--write-mode", choices=list(map(str, WriteMode)), default=WriteMode.REPLACE
    )

    refresh = command(_refresh, "source", "target")
    refresh.add_argument("--format", choices=["csv", "parquet", "mixed"], default="csv")
    refresh.add_argument("--mode", choices=list(map(str, Mode)), default=Mode.RAW)
    refresh.add_argument("--separator", default=",")
    refresh.add_argument(
        "--day-first", action="store_true", help="read 05/03/24 as 5 March"
    )
    refresh.add_argument("--brand-list")
    refresh.add_argument(
        "--views",
        metavar="SCHEMA",
        help="point views in this catalog schema at the new star",
    )

    command(_check, "target")
    command(_compare, "old_target", "new_target")
    command(_export, "target", "folder")
    command(_import, "export", "data_dir").add_argument("--separator", default=",")
    command(_validate, "data_dir", "dictionary", "target")
    command(_merge, "delivery", "target")
    command(_withdraw, "target").add_argument("delivery", type=int)
    command(_loads, "target")

    stream = command(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("target")
    stream.add_argument(
        "inbox",
        nargs="+",
        help="correction_match takes two: registrations, then corrections",
    )
    stream.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "5 minutes"',
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rodante").setLevel(logging.INFO)
    options = _parser().parse_args(arguments)
    try:
        return 0 if options.action(options) else 1
    except _USER_FACING_ERRORS as error:
        log.error("%s", error)
        return 1
