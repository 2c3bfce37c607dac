"""Command-line interface for predefined queries, ad hoc SQL and warehouse maintenance jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.catalog import register_sql
from hailyard.jobs import cleaning, extracts, fares, feeds, load, rebuild
from hailyard.operators.quality import quality_scorecard
from hailyard.queries.index import QUERIES
from hailyard.session import build_session
from hailyard.sources.namespace import publish_tables
from hailyard.sources.schemas import SYSTEM_USER
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import Run, Warehouse
from hailyard.streaming.batches import process_available
from hailyard.streaming.index import STREAMS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        TableFolder(spark, args.start_from) if args.start_from else None,
    )


def _create_run(spark: SparkSession, args: Arguments) -> Run:
    return _open_warehouse(spark, args).run(args.label)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a table folder."""
    return QUERIES[args.name](spark, args.tables)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement over the tables, views, reports and fare formula."""
    register_sql(spark, _open_warehouse(spark, args))
    return spark.sql(args.statement)


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read any warehouse table, such as a quarantine table, or the current result of a streaming job."""
    warehouse = _open_warehouse(spark, args)
    return (
        STREAMS[args.name].result(warehouse)
        if args.name in STREAMS
        else warehouse[args.name]
    )


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the failing data quality rules and their violation counts."""
    failed_rules = quality_scorecard(_open_warehouse(spark, args)).filter(
        F.col("violations") > 0
    )
    return failed_rules.orderBy("table_name", "rule", "column_name")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the six tables with dumps of the operational database."""
    run = _create_run(spark, args)
    line_end = "\r\n" if args.crlf else "\n"
    dialect = {
        "file_format": args.format,
        "line_end": line_end,
        "null_text": args.null_text,
    }
    load.load_database(run, args.dumps, args.namespace, **dialect)
    return load.load_report(run.warehouse)


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine rows that violate a data quality rule, along with their dependent rows."""
    return (
        cleaning.clean_database(_create_run(spark, args))
        .groupBy("table_name", "reason")
        .agg(F.count("*").alias("rows"))
    )


def _dump(spark: SparkSession, args: Arguments) -> None:
    """Write the six tables as dumps for the operational database."""
    load.dump_database(_open_warehouse(spark, args), args.dumps, args.format)


def _apply_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply inserts, updates, deletes and key remappings from the six feeds."""
    return feeds.apply_feeds(
        _create_run(spark, args), TableFolder(spark, args.feeds)
    ).orderBy("step", "table_name", "outcome")


def _adjust_fares(spark: SparkSession, args: Arguments) -> DataFrame:
    """Multiply the final fares of matching trips by a factor, and audit each change."""
    adjustment = fares.adjust_fares(
        _create_run(spark, args), args.factor, F.expr(args.where), args.user
    )
    if not adjustment.applied:
        rejected_trip_id = (
            adjustment.outcomes.filter(F.col("outcome") == "refused")
            .agg(F.min("trip_id"))
            .first()[0]
        )
        raise SystemExit(
            f"No fare was changed: trip {rejected_trip_id} ends too early or its new fare doesn't fit"
        )
    return adjustment.outcomes.groupBy("outcome").agg(F.count("*").alias("trips"))


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the five analyst extracts as CSV."""
    extracts.export_extracts(
        _open_warehouse(spark, args), Warehouse(spark, args.extracts).run(args.label)
    )
    return extracts.profile_extracts(extracts.read_extracts(spark, args.extracts))


def _analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the five analyses on a folder of extracts, store the results and report summary metrics."""
    return extracts.analyse_extracts(_create_run(spark, args), args.extracts)


def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a table folder into a new warehouse, adjust fares and publish every report and analysis."""
    settings = rebuild.RebuildSettings(args.first_day, args.last_day, args.top)
    return rebuild.rebuild_all(spark, args.tables, args.warehouse, settings)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    writer = STREAMS[args.job].watch(
        args.inbox, _open_warehouse(spark, args), args.files_per_batch
    )
    if args.every is None:
        process_available(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the six tables into a catalog namespace, with trips and ratings bucketed on their join key."""
    publish_tables(
        _open_warehouse(spark, args), args.namespace, args.location, args.buckets
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's appends and upserts into a single snapshot."""
    _create_run(spark, args).compact(args.table)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailyard", description="Ride-hailing analytics and data upkeep on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, action: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    output_opts, warehouse_opts, label_opts, dump_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output_opts.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    output_opts.add_argument(
        "--rows", type=int, default=40, help="how many rows to print"
    )
    warehouse_opts.add_argument("warehouse", help="the warehouse folder")
    warehouse_opts.add_argument(
        "--start-from",
        metavar="TABLES",
        help="a table folder for the tables not stored yet",
    )
    label_opts.add_argument(
        "--label",
        required=True,
        help="the run's name; give the same one to finish a stopped run",
    )
    dump_opts.add_argument("dumps", help="the folder with one dump per table")
    dump_opts.add_argument("--format", choices=("csv", "parquet"), default="csv")

    add_argument = add_command("query", _query, output_opts)
    add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    add_argument("tables", help="the table folder")

    add_command("sql", _sql, warehouse_opts, output_opts)("statement")
    add_command("show", _show, warehouse_opts, output_opts)(
        "name", help="a table or a streaming job"
    )
    add_command("check", _check, warehouse_opts, output_opts)
    add_command("clean", _clean, warehouse_opts, label_opts, output_opts)
    add_command("dump", _dump, warehouse_opts, dump_opts)
    add_command("apply-feeds", _apply_feeds, warehouse_opts, label_opts, output_opts)(
        "feeds", help="the table folder with the feeds"
    )
    add_command("export", _export, warehouse_opts, label_opts, output_opts)(
        "extracts", help="the folder for the extracts"
    )
    add_command("analyse", _analyse, warehouse_opts, label_opts, output_opts)(
        "extracts", help="the folder with the extracts"
    )
    add_command("compact", _compact, warehouse_opts, label_opts)("table")

    add_argument = add_command(
        "load", _load, warehouse_opts, dump_opts, label_opts, output_opts
    )
    add_argument(
        "--namespace", default="rides", help="where the catalog shows the loaded tables"
    )
    add_argument(
        "--crlf", action="store_true", help="the rows of the CSV dumps end with CRLF"
    )
    add_argument(
        "--null-text",
        help="the word for null in the CSV dumps, if it isn't an empty field",
    )

    add_argument = add_command(
        "adjust-fares", _adjust_fares, warehouse_opts, label_opts, output_opts
    )
    add_argument("--factor", required=True, help="such as 1.10")
    add_argument(
        "--where", required=True, help="a SQL condition that chooses the trips"
    )
    add_argument("--user", default=SYSTEM_USER, help="who the audit trail names")

    add_argument = add_command("rebuild", _rebuild, output_opts)
    add_argument(
        "warehouse",
        help="the warehouse folder; give the same one to finish a stopped rebuild",
    )
    add_argument("tables", help="the table folder")
    add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="of the revenue and top drivers reports",
    )
    add_argument("--last-day", type=date.fromisoformat, required=True)
    add_argument(
        "--top",
        type=int,
        default=rebuild.RebuildSettings.top_n,
        help="how many drivers to report",
    )

    add_argument = add_command("publish", _publish, warehouse_opts)
    add_argument("namespace")
    add_argument("location", help="the folder in which each copy gets a new subfolder")
    add_argument(
        "--buckets",
        type=int,
        required=True,
        help="enough to keep each within a few hundred megabytes of trips",
    )

    add_argument = add_command("stream", _stream, warehouse_opts)
    add_argument("job", choices=STREAMS)
    add_argument("inbox", help="the folder in which the files arrive")
    add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hailyard").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
