"""Build monthly fish-landing tables from ledgers, zipped extracts and crosstabs."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quaybook.catalog import table_jobs
from quaybook.functions.dates import STANDARD_DATES
from quaybook.maintenance import corrections, editions, extracts
from quaybook.operators.monthly import project_monthly
from quaybook.operators.screening import Screened
from quaybook.plans import archives, crosstabs, exports, inbox, ledger, salvage
from quaybook.session import build_session
from quaybook.sinks.files import write_parquet
from quaybook.sources.tables import bind_sheets
from quaybook.streaming.deliveries import ArchiveIngestStream, CrosstabPublishStream
from quaybook.streaming.ledger import (
    CorrectedMonthlyStream,
    DeduplicationStream,
    IntakeQualityStream,
    MonthlyStream,
)
from quaybook.streaming.notes import UnsettledNotesStream
from quaybook.vocabulary import FALLBACK_DATE_FORMATS, ORIGINS

DISPLAY_ROWS = 10

STREAMS = {
    "monthly": MonthlyStream,
    "corrected": CorrectedMonthlyStream,
    "first-copies": DeduplicationStream,
    "intake-quality": IntakeQualityStream,
    "unsettled-notes": UnsettledNotesStream,
    "archives": ArchiveIngestStream,
    "crosstabs": CrosstabPublishStream,
}

_LEDGER_HELP = "a ledger as a Parquet table"
_FILES_HELP = "a folder of delivered files, or a .parquet table of them"
_SNIFF_HELP = "ask the records where a header shows no separator"

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | Screened]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then preview its output rows and any rejected input."""
    args = _build_parser().parse_args(argv)
    result = args.command(build_session(), args)
    output_df, rejected_df = result if isinstance(result, Screened) else (result, None)
    output_df.show(DISPLAY_ROWS)
    if rejected_df is not None and (count := rejected_df.count()):
        print(f"Rejected: {count}")
        rejected_df.show(DISPLAY_ROWS, truncate=60)


def _cmd_monthly(spark: SparkSession, args: Args) -> Screened:
    """Aggregate a ledger by month."""
    return ledger.roll_up_ledger(spark, args.source, args.output, args.date_format)


def _cmd_clean(spark: SparkSession, args: Args) -> Screened:
    """Write a ledger's typed sales lines, and its remaining rows with a rejection reason."""
    return ledger.write_clean_lines(spark.read.parquet(args.source), args.output)


def _cmd_to_crosstab(spark: SparkSession, args: Args) -> DataFrame:
    """Publish a ledger as crosstabs per species."""
    raw_df = spark.read.parquet(args.source)
    return ledger.publish_species_crosstabs(raw_df, args.output, args.years)


def _cmd_year(spark: SparkSession, args: Args) -> Screened:
    """Aggregate one year's zipped extracts by month."""
    return archives.roll_up_year(args.source, args.year, args.output, args.date_format)


def _cmd_backfill(spark: SparkSession, args: Args) -> Screened:
    """Backfill multiple extract years, resuming where the previous run stopped."""
    return archives.backfill_years(
        args.source, args.output, args.years, args.redo, date_formats=args.date_format
    )


def _combine(spark: SparkSession, args: Args) -> Screened:
    """Aggregate all extract years into one series."""
    return archives.combine_years(args.source, args.output, args.date_format)


def _cmd_load(spark: SparkSession, args: Args) -> Screened:
    """Unpack zipped extracts into one raw ledger table."""
    return archives.load_ledger(args.source, args.output, args.years)


def _cmd_preview(spark: SparkSession, args: Args) -> Screened:
    """Write the first records of every zipped extract."""
    return archives.read_archive_cells(args.source, args.records).write(
        args.output, "preview"
    )


def _cmd_crosstabs(spark: SparkSession, args: Args) -> Screened:
    """Unpivot one origin's crosstab files into monthly rows per file."""
    origin = next(origin for origin in ORIGINS if origin.name == args.origin)
    monthly = crosstabs.crosstab_files_to_monthly(
        args.source, origin, args.date_format, args.sniff
    )
    return monthly.write(args.output, origin.name)


def _cmd_publish(spark: SparkSession, args: Args) -> Screened:
    """Publish the domestic and foreign crosstabs as Parquet and CSV."""
    return crosstabs.publish_crosstabs(
        args.source, args.output, args.date_format, args.sniff
    )


def _cmd_loose(spark: SparkSession, args: Args) -> Screened:
    """Aggregate unzipped ledger files by origin and month."""
    monthly = exports.aggregate_unzipped_ledgers(
        args.source, args.date_format, args.sniff
    )
    return monthly.write(args.output, "loose_monthly")


def _cmd_inbox(spark: SparkSession, args: Args) -> Screened:
    """Classify inbox files by content as archives, ledgers or crosstabs, and aggregate each."""
    return inbox.roll_up_inbox(
        args.source, args.output, args.further_date_formats, args.sniff
    )


def _cmd_cells(spark: SparkSession, args: Args) -> Screened:
    """Read delimited files of any dialect into one table of cells."""
    return exports.read_export_cells(args.source, args.sniff).write(
        args.output, "cells"
    )


def _cmd_salvage(spark: SparkSession, args: Args) -> Screened:
    """Recover records from rejected archives and exports."""
    return salvage.salvage(args.source, args.exports, args.output)


def _cmd_upsert(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert a ledger's extracts into the table of latest lines."""
    return corrections.upsert_extracts(spark.read.parquet(args.source), args.output)


def _cmd_merge(spark: SparkSession, args: Args) -> DataFrame:
    """Merge a ledger's extracts into the stored corrected monthly totals."""
    totals = corrections.merge_monthly_loads(
        spark.read.parquet(args.source), args.output
    )
    return project_monthly(totals.read())


def _cmd_editions(spark: SparkSession, args: Args) -> Screened:
    """Merge crosstab editions into the stored series per receiver."""
    return editions.merge_editions(
        bind_sheets(spark.read.parquet(args.source)), args.output
    )


def _cmd_refresh(spark: SparkSession, args: Args) -> Screened:
    """Refresh the stored monthly totals from newly delivered zipped extracts."""
    return extracts.refresh_extracts(args.source, args.output, args.date_format)


def _cmd_stream(spark: SparkSession, args: Args) -> DataFrame:
    """Process incoming Parquet files with a streaming job."""
    return STREAMS[args.job](spark, args.output).run(args.source, args.every)


def _cmd_report(spark: SparkSession, args: Args) -> DataFrame:
    """Run an audit, report, model or step on a data folder and write its output."""
    report_df = table_jobs()[args.name](spark, args.source)
    return write_parquet(report_df, f"{args.output}/{args.name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quaybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    date_options, sniff_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    date_options.add_argument(
        "--date-format",
        action="append",
        help=f"a Spark datetime pattern, or '{STANDARD_DATES}' for the default; may be repeated",
    )
    sniff_options.add_argument("--sniff", action="store_true", help=_SNIFF_HELP)

    def add_command(
        name: str, command: Command, source_help: str, *parents
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="the folder to write the outputs in")
        subparser.set_defaults(command=command)
        return subparser

    years_kwargs = {"type": int, "nargs": "+", "metavar": "YEAR"}
    add_command("monthly", _cmd_monthly, f"{_LEDGER_HELP} or a .csv", date_options)
    add_command("clean", _cmd_clean, _LEDGER_HELP)
    add_command("to-crosstab", _cmd_to_crosstab, _LEDGER_HELP).add_argument(
        "--years", default=ledger.CROSSTAB_YEARS, **years_kwargs
    )
    add_command("year", _cmd_year, _FILES_HELP, date_options).add_argument(
        "year", type=int, help="the extract year"
    )
    backfill_parser = add_command("backfill", _cmd_backfill, _FILES_HELP, date_options)
    backfill_parser.add_argument("--years", **years_kwargs)
    backfill_parser.add_argument(
        "--redo", action="store_true", help="also redo finished years"
    )
    add_command("combine", _combine, _FILES_HELP, date_options)
    add_command("load", _cmd_load, _FILES_HELP).add_argument("--years", **years_kwargs)
    add_command("preview", _cmd_preview, _FILES_HELP).add_argument(
        "--records", type=int, default=archives.PREVIEW_RECORDS
    )
    add_command(
        "crosstabs", _cmd_crosstabs, _FILES_HELP, date_options, sniff_options
    ).add_argument("origin", choices=[origin.name for origin in ORIGINS])
    add_command("publish", _cmd_publish, _FILES_HELP, date_options, sniff_options)
    add_command("loose", _cmd_loose, _FILES_HELP, date_options, sniff_options)
    inbox_parser = add_command("inbox", _cmd_inbox, _FILES_HELP)
    inbox_parser.add_argument(
        "--further-date-formats",
        nargs="*",
        default=FALLBACK_DATE_FORMATS,
        metavar="PATTERN",
    )
    inbox_parser.add_argument(
        "--sniff", action=argparse.BooleanOptionalAction, default=True, help=_SNIFF_HELP
    )
    add_command("cells", _cmd_cells, _FILES_HELP, sniff_options)
    add_command(
        "salvage", _cmd_salvage, "the archives, as a folder or table"
    ).add_argument("exports", help="the loose files, as a folder or table")
    add_command("upsert", _cmd_upsert, _LEDGER_HELP)
    add_command("merge", _cmd_merge, _LEDGER_HELP)
    add_command("editions", _cmd_editions, "sheet rows as a Parquet table")
    add_command("refresh", _cmd_refresh, _FILES_HELP, date_options)
    stream_parser = add_command(
        "stream", _cmd_stream, "the folder in which Parquet files arrive"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    add_command("report", _cmd_report, "the data folder").add_argument(
        "name", choices=sorted(table_jobs()), metavar="name", help="one of %(choices)s"
    )
    return parser
