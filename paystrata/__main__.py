"""CLI entry point: ``python -m paystrata --warehouse <root> <command>``. Exits with code 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from paystrata.entities import CSV, ENTITIES, POSTGRES, TRANSACTIONS
from paystrata.functions.times import Period, utc_now
from paystrata.ingestion.feeds import Feed, api_feed, csv_feed, database_feed
from paystrata.ingestion.loader import Loader, outcome_frame
from paystrata.ingestion.recovery import recover_all
from paystrata.operators.schema import to_ddl
from paystrata.plans.daily_run import from_deliveries, from_feeds, run_daily
from paystrata.plans.maintenance import RETENTION, run_weekly
from paystrata.plans.named import publish_warehouse
from paystrata.quality.landed import FRESHNESS_LIMITS, compute_landing_freshness
from paystrata.session import build_session
from paystrata.sources.api_pages import PAGE_FIELDS
from paystrata.sources.database import Database
from paystrata.sources.exports import read_landing
from paystrata.storage.warehouse import Warehouse
from paystrata.streaming import appends, merges

STREAMS = {job.name: job for job in (*appends.JOBS, *merges.JOBS)}


def _build_feeds(warehouse: Warehouse, args: argparse.Namespace) -> list[Feed]:
    """Build feeds for the given sources. If both a database and API pages are given, the pages are the fallback."""
    feeds = []
    if args.csv:
        csv_entities = (entity for entity in ENTITIES if entity.source_system == CSV)
        feeds += [
            csv_feed(entity, f"{args.csv}/{entity.name}.csv") for entity in csv_entities
        ]
    if args.database:
        database = Database(**json.loads(args.database.read_text()))
        db_entities = (
            entity for entity in ENTITIES if entity.source_system == POSTGRES
        )
        feeds += [
            database_feed(entity, database, allowance=args.allowance)
            for entity in db_entities
        ]
    if args.pages:
        pages = warehouse.spark.read.schema(to_ddl(PAGE_FIELDS)).parquet(args.pages)
        feeds.append(api_feed(warehouse, pages, allowance=args.allowance))
    if not feeds:
        raise SystemExit("name at least one source: --csv, --database or --pages")
    return feeds


def ingest(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load what is new in the sources into landing."""
    outcomes = Loader(warehouse).load_all(_build_feeds(warehouse, args), args.run_id)
    outcome_frame(warehouse.spark, outcomes).show(truncate=False)
    return not any(outcome.failed for outcome in outcomes)


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Reload whole days of transactions without moving the mark."""
    feeds = [
        feed for feed in _build_feeds(warehouse, args) if feed.entity is TRANSACTIONS
    ]
    if not feeds:
        raise SystemExit("a backfill needs --database or --pages")
    outcome = Loader(warehouse).backfill(
        feeds[0], args.run_id, Period.days(args.first_day, args.last_day)
    )
    outcome_frame(warehouse.spark, [outcome]).show(truncate=False)
    return True


def recover(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Roll back every batch whose mark was never committed. The next daily run takes it out of the models."""
    print(json.dumps(recover_all(Loader(warehouse))))
    return True


def daily(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Land, build all models and check them. Give the same run id again to resume."""
    if args.export:
        landing = from_deliveries(read_landing(warehouse.spark, args.export))
    else:
        landing = from_feeds(_build_feeds(warehouse, args))
    status = run_daily(warehouse, args.run_id, landing, full=args.full)
    print(f"run {args.run_id}: {status}")
    return status == "success"


def maintain(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Compact the star schema and list the files that may be deleted."""
    stale_files = run_weekly(warehouse, args.run_id, utc_now(), args.retention)
    print(f"{stale_files.count()} stale file(s) listed in purge_list")
    return True


def freshness(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Show how long ago each incremental table was loaded; fail if one is past its error limit."""
    landing = {entity: warehouse.landing(entity).read() for entity in FRESHNESS_LIMITS}
    report = compute_landing_freshness(landing, [utc_now()]).collect()
    for row in report:
        print(
            f"{row.table_name}: {row.status}, last loaded {row.last_loaded_at or 'never'}"
        )
    return all(row.status != "error" for row in report)


def stream(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a streaming job on a folder of arriving Parquet files."""
    STREAMS[args.job].start(
        warehouse, args.inbox, args.files_per_batch, args.drain
    ).awaitTermination()
    return True


def publish(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Publish the tables by schema and name in the session's catalog. The names then follow every write."""
    publish_warehouse(warehouse, dict(args.schema))
    return True


def sql(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Show the result of a query on the warehouse's tables, logs and streams."""
    warehouse.register_views()
    warehouse.publish_names(warehouse.schemas)
    for name in (warehouse.root / "state" / "streams").find("*"):
        STREAMS[name].result(warehouse).createOrReplaceTempView(name)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)
    return True


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paystrata", description="An incremental payments warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the root folder, on storage that all executors reach",
    )
    parser.add_argument(
        "--run-id",
        default=f"run_{utc_now():%Y%m%dT%H%M%S}",
        help="also the id of the batch",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for command in (
        ingest,
        backfill,
        recover,
        daily,
        maintain,
        freshness,
        stream,
        publish,
        sql,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    for command in (ingest, backfill, daily):
        add = parsers[command].add_argument
        add(
            "--csv",
            help="a folder with merchants.csv, devices.csv and payment_methods.csv",
        )
        add(
            "--database",
            type=Path,
            help="a local JSON file with the JDBC url, its properties and a schema",
        )
        add("--pages", help="the API's stored responses, as Parquet")
        add(
            "--allowance",
            type=_hours,
            default=timedelta(0),
            metavar="HOURS",
            help="re-read this far behind the mark",
        )
    parsers[backfill].add_argument("first_day", type=date.fromisoformat)
    parsers[backfill].add_argument("last_day", type=date.fromisoformat, nargs="?")
    parsers[daily].add_argument(
        "--export", help="land this folder of exported tables and not the sources"
    )
    parsers[daily].add_argument(
        "--full", action="store_true", help="rebuild all models from landing"
    )
    parsers[maintain].add_argument(
        "--retention", type=_hours, default=RETENTION, metavar="HOURS"
    )
    parsers[stream].add_argument("job", choices=STREAMS)
    parsers[stream].add_argument("inbox")
    parsers[stream].add_argument("--files-per-batch", type=int)
    parsers[stream].add_argument(
        "--drain", action="store_true", help="stop once the files now present are done"
    )
    parsers[publish].add_argument(
        "--schema", nargs=2, action="append", default=[], metavar=("AREA", "NAME")
    )
    parsers[sql].add_argument("query")
    parsers[sql].add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return 0 if args.command(Warehouse(build_session(), args.warehouse), args) else 1


if __name__ == "__main__":
    sys.exit(main())
