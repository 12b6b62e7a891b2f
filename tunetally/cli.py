"""Ingestion, daily KPIs and analytics for music-listening events."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tunetally.plans.compaction import TARGET_BYTES, compact
from tunetally.plans.enrichment_job import run_enrichment
from tunetally.plans.ingest import Ingest, Locations, Options
from tunetally.plans.intake import quarantine_records
from tunetally.plans.kpi_job import run_kpis
from tunetally.plans.results import RESULTS
from tunetally.plans.scopes import SCOPES
from tunetally.plans.serving import ItemTables
from tunetally.schemas import QUEUE_MESSAGES, SONG_DETAILS, USER_DETAILS
from tunetally.session import session_builder
from tunetally.sources import csv_files, paths
from tunetally.sources.partitioned import PartitionedTable
from tunetally.sources.tables import FORMATS, read_input, write_table
from tunetally.streaming.landing import LandingIngest

QUERY_PACKAGES = ("plans", "quality", "reports", "streaming", "discovery", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tunetally.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(session_builder(f"tunetally {args.command}").getOrCreate(), args)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """add song and user details to listens"""
    inputs = [args.listens, args.songs, args.users]
    run_enrichment(
        spark, *inputs, args.output, args.format, args.output_format, gzip=args.gzip
    )


def _kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """write genre statistics and top songs from enriched listens"""
    run_kpis(spark, args.enriched, args.output, args.format)


def _load_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the two result folders into keyed tables of text attributes"""
    ItemTables(spark, args.serving).load(
        {r.name: f"{args.results}/{r.name}" for r in RESULTS}
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate, enrich, publish and archive the files that notifications announce"""
    locations = Locations(args.landing, args.output, args.serving, args.archive)
    options = Options(
        args.scope, args.decode_keys, args.separate_rejected, resolve_keys=args.replay
    )
    workflow = Ingest(*_read_songs_and_users(spark, args), locations, options)
    workflow.run(
        read_input(spark, args.messages, QUEUE_MESSAGES, "parquet"), replay=args.replay
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """enrich, store and archive files as they land"""
    locations = args.output, args.landing, args.archive
    job = LandingIngest(
        *_read_songs_and_users(spark, args), *locations, args.files_per_batch
    )
    job.start(job.watch(), args.every).awaitTermination()


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """split the records of a landing folder into a clean and a quarantine table"""
    paths.require_no_overlap(spark, args.landing, [args.clean, args.quarantine])
    folder, files = csv_files.find_files(spark, args.landing)
    blocks = csv_files.read_blocks(files, folder, numbered=True)
    quarantine_records(blocks, args.clean, args.quarantine)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge the small files of a Parquet table that is partitioned by day"""
    schema = spark.read.parquet(args.table, mergeSchema=True).schema
    table = PartitionedTable(spark, args.table, schema)
    if "batch" in table.schema.names:
        raise ValueError(
            f"{args.table} belongs to a running job, which compacts it itself"
        )
    compact(table, args.target_bytes)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a named query over a dataset folder"""
    paths.require_no_overlap(spark, args.output, [args.data])
    write_table(discover_queries()[args.name](spark, args.data), args.output, "parquet")


def _read_songs_and_users(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, args.songs, SONG_DETAILS, args.format),
        read_input(spark, args.users, USER_DETAILS, args.format),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.set_defaults(job=job)
        for option in path_options.split():
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    enrich = add_command("enrich", _enrich, "listens songs users output")
    enrich.add_argument("--output-format", choices=FORMATS, default="csv")
    enrich.add_argument(
        "--gzip",
        action=argparse.BooleanOptionalAction,
        help="compress CSV; default: if large",
    )

    kpis = add_command("kpis", _kpis, "enriched output")
    add_command("load-items", _load_items, "results serving")
    add_command("quarantine", _quarantine, "landing clean quarantine")

    ingest = add_command(
        "ingest", _ingest, "messages songs users landing output serving archive"
    )
    ingest.add_argument("--scope", choices=list(SCOPES), default=Options.scope)
    ingest.add_argument(
        "--decode-keys", action="store_true", help="form-decode announced keys"
    )
    ingest.add_argument(
        "--separate-rejected", action="store_true", help="archive them apart"
    )
    ingest.add_argument(
        "--replay", action="store_true", help="take what earlier runs missed"
    )

    watch = add_command("watch", _watch, "songs users landing output archive")
    watch.add_argument("--files-per-batch", type=int, default=3)
    watch.add_argument(
        "--every", help='keep running, with a batch each "1 minute" or so'
    )

    compaction = add_command("compact", _compact, "table")
    compaction.add_argument("--target-bytes", type=int, default=TARGET_BYTES)

    query = add_command("query", _query, "data output")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")

    for subparser in (enrich, kpis, ingest, watch):
        subparser.add_argument(
            "--format", choices=FORMATS, default="csv", help="of the input tables"
        )
    return parser
