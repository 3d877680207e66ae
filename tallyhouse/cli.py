"""Build, update and query a payment-card warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.jobs import JOBS, get_job_description, writes_tables
from tallyhouse.layers import Layers, StoredLayers
from tallyhouse.models.fraud import score_purchases
from tallyhouse.plans import incremental, refresh, views
from tallyhouse.plans.masking import get_export_path, export_masked_cards
from tallyhouse.schemas import RAW_TABLES, RAW_TRANSACTIONS
from tallyhouse.session import get_session
from tallyhouse.sources import ingest
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, exports, marts, sessions, transactions

Arguments = argparse.Namespace

LIVE_TABLES = {
    "daily_revenue": marts.update_daily_revenue,
    "customer_ltv": marts.update_lifetime_value,
    "merchant_error_windows": marts.update_error_windows,
    "card_sessions": sessions.update_card_sessions,
    "suspicious_alerts": alerts.update_alerts,
}
_RAW_TABLES = {spec.name: spec for spec in RAW_TABLES}


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _refresh(args: Arguments) -> DataFrame:
    """Rebuild the whole warehouse from a folder of four CSV exports."""
    return refresh.refresh_warehouse(_open_warehouse(args), args.exports, args.run_id)


def _update(args: Arguments) -> DataFrame:
    """Apply later transaction, card and customer deliveries to a built warehouse."""
    warehouse = _open_warehouse(args)
    incremental.apply_deliveries(warehouse, Layers(warehouse.spark, args.deliveries))
    return refresh.compute_curated_key_stats(warehouse)


def _load(args: Arguments) -> DataFrame:
    """Replace the raw tables from many folders of exports, and report on each file."""
    return ingest.load_folders(
        _open_warehouse(args), args.folders, multiline=not args.single_line
    )


def _watch(args: Arguments) -> DataFrame:
    """Append CSV exports to a raw table as they land."""
    warehouse = _open_warehouse(args)
    spec = _RAW_TABLES[args.table]
    exports.start_export_ingestion(
        warehouse, args.folders, spec, args.once
    ).awaitTermination()
    return exports.build_arrival_report(warehouse, spec)


def _stream(args: Arguments) -> None:
    """Clean raw transactions as their Parquet files land, and keep live tables current."""
    warehouse = _open_warehouse(args)
    raw_stream = transactions.read_transaction_stream(
        warehouse.spark, args.landing, args.batch_bytes
    )
    updaters = [LIVE_TABLES[name] for name in args.keep]
    transactions.process_transactions(
        raw_stream, warehouse, updaters, args.once
    ).awaitTermination()


def _sql(args: Arguments) -> DataFrame:
    """Run a SQL statement over the marts and the stored tables."""
    warehouse = _open_warehouse(args)
    views.publish_catalog(warehouse)
    return warehouse.spark.sql(args.statement)


def _score(args: Arguments) -> DataFrame:
    """Score the warehouse's purchases with the fraud model stored in it."""
    tables = StoredLayers(_open_warehouse(args))
    return score_purchases(tables.transactions(), tables.cards(), tables.warehouse)


def _export_cards(args: Arguments) -> None:
    """Export the cards without their numbers and security codes, and print the export's folder."""
    tables = StoredLayers(_open_warehouse(args))
    secret = args.secret_file.read_bytes()
    export_masked_cards(tables.cards(), args.destination, secret)
    print(get_export_path(args.destination))


def _list_obsolete(args: Arguments) -> None:
    """Print the folders of replaced and abandoned loads, which a retention job may remove."""
    for path in _open_warehouse(args).obsolete_folders():
        print(path)


def _run(args: Arguments) -> DataFrame:
    """Run one job on a warehouse or on a folder of raw Parquet tables."""
    if args.store_in and not writes_tables(args.job):
        raise SystemExit(
            f"{args.job} stores no tables; use --output to keep its result."
        )
    options = {"out": args.store_in} if args.store_in else {}
    return JOBS[args.job](get_session(), args.data, **options)


def _list(_args: Arguments) -> None:
    """List the jobs that `run` takes."""
    width = max(map(len, JOBS))
    print(
        "".join(f"{name:{width}}  {get_job_description(name)}\n" for name in JOBS),
        end="",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, **positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument, help_text in positional_args.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    warehouse_arg = {"warehouse": "the warehouse's root folder"}
    folders_help = "a folder of exports, or a quoted glob pattern for many"
    once_options = {
        "action": "store_true",
        "help": "stop after the files that have landed so far",
    }

    subparser = add_command(
        "refresh", _refresh, **warehouse_arg, exports="the folder of exports"
    )
    subparser.add_argument("--run-id", help="resume the stopped run of this id")
    add_command(
        "update",
        _update,
        **warehouse_arg,
        deliveries="the folder of the delivered tables",
    )
    subparser = add_command("load", _load, **warehouse_arg, folders=folders_help)
    subparser.add_argument(
        "--single-line", action="store_true", help="end a record at every line break"
    )
    subparser = add_command("watch", _watch, **warehouse_arg, folders=folders_help)
    subparser.add_argument(
        "--table", choices=_RAW_TABLES, default=RAW_TRANSACTIONS.name
    )
    subparser.add_argument("--once", **once_options)
    subparser = add_command(
        "stream", _stream, **warehouse_arg, landing="the folder in which files land"
    )
    subparser.add_argument(
        "--keep", nargs="+", choices=LIVE_TABLES, default=[], help="tables to update"
    )
    subparser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )
    subparser.add_argument("--once", **once_options)
    add_command("sql", _sql, **warehouse_arg, statement="a Spark SQL statement")
    add_command("score", _score, **warehouse_arg)
    subparser = add_command(
        "export-cards",
        _export_cards,
        **warehouse_arg,
        destination="the analysts' folder",
    )
    subparser.add_argument(
        "--secret-file", type=Path, required=True, help="holds the key for the tokens"
    )
    add_command("obsolete", _list_obsolete, **warehouse_arg)
    subparser = add_command("run", _run)
    subparser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `list`"
    )
    subparser.add_argument(
        "data", help="a warehouse, or a folder of raw Parquet tables"
    )
    subparser.add_argument(
        "--store-in", help="the warehouse for the tables that the job stores"
    )
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.action(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
