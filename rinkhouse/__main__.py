"""The command line: list the plans, run one, or refresh a warehouse from the live service."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rinkhouse.loads.refresh import refresh
from rinkhouse.loads.snapshots import FEEDS, fetch_feed
from rinkhouse.plans import catalog
from rinkhouse.session import build_session
from rinkhouse.sources.transports import HttpTransport
from rinkhouse.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rinkhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="name and describe every plan").set_defaults(
        act=_list_plans
    )

    run_parser = subparsers.add_parser(
        "run", help="run a plan without changing the data folder"
    )
    run_parser.add_argument("plan", choices=catalog(), metavar="PLAN")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument("--out", help="write the result to this new Parquet folder")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --out"
    )
    run_parser.set_defaults(act=_run_plan)

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring a warehouse up to date, in place"
    )
    refresh_parser.add_argument("root", metavar="WAREHOUSE_DIR")
    refresh_parser.add_argument(
        "--document-url", required=True, help="a template containing {game_id}"
    )
    for feed in FEEDS:
        refresh_parser.add_argument(
            f"--{feed.name}-url", help=f"first retrieve the {feed.name} from here"
        )
    refresh_parser.add_argument(
        "--rate", type=float, default=2.0, help="requests per second, in all"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on an uncastable value"
    )
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="shred only new documents"
    )
    refresh_parser.set_defaults(act=_refresh)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rinkhouse").setLevel(logging.INFO)
    options.act(options)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in catalog().items():
        print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    result = catalog()[options.plan](_create_session(options), options.data_dir)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=60)


def _refresh(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_create_session(options), options.root)
    transport = HttpTransport(options.rate)
    for feed in FEEDS:
        if url := getattr(options, f"{feed.name}_url"):
            fetch_feed(warehouse, feed, [url], transport)
    refresh(
        warehouse, transport, options.document_url, options.strict, options.incremental
    ).show()


if __name__ == "__main__":
    main()
