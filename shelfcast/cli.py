"""Clean retail sales, report on them and forecast demand. Each command runs one job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_SETTINGS, Settings
from shelfcast.models.demand_model import DemandModel
from shelfcast.plans.clean_history import clean_history
from shelfcast.plans.files_to_forecast import run_forecast_pipeline
from shelfcast.plans.forecasting import batch_forecast
from shelfcast.plans.landing import reconcile_uploads
from shelfcast.plans.release import retrain_and_release
from shelfcast.plans.revision_history import RevisionHistory
from shelfcast.plans.sales_feed import upsert_sales
from shelfcast.plans.sales_reports import run_reports
from shelfcast.plans.training import train_and_evaluate
from shelfcast.queries.listing import all_queries
from shelfcast.schema import FEED_SCHEMA
from shelfcast.session import build_session
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.tables import read_sales, overwrite_parquet, stream_files
from shelfcast.sources.uploads import read_uploads
from shelfcast.streaming.daily import DailyForecastErrors, DailyStoreUnits
from shelfcast.streaming.forecasts import ForecastRequests
from shelfcast.streaming.quality import FeedQuality
from shelfcast.streaming.sales import CleanFeed, LatestDeliveries
from shelfcast.streaming.trends import LiveTrends

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

STREAMS = [
    "latest-figures",
    "store-units",
    "feed-quality",
    "clean-rows",
    "trends",
    "forecast-errors",
    "forecasts",
]

_SALES_HELP = "Parquet folder of clean sales"
_FEED_HELP = "Parquet folder of raw deliveries"
_TABLE_HELP = "catalog name of the clean sales, such as retail.sales"


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take uploaded files all the way to forecasts, resuming a stopped run."""
    lines = read_uploads(spark, args.uploads)
    return run_forecast_pipeline(lines, args.root, args.table, args.settings)


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn the CSV history into the clean, published table."""
    settings = args.settings
    clean_history(
        spark, args.history, args.sales, args.table, settings.rules, settings.layout
    )
    return spark.table(args.table)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the six standard reports as CSV."""
    publish_table(spark, args.table, args.sales)
    return run_reports(spark, args.table, args.reports, args.settings.layout)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the demand model, and compare it with the baseline."""
    sales = _load_sales(spark, args)
    return train_and_evaluate(
        sales, args.model, args.settings.splits, args.settings.forest
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model on all history, and release it if it forecasts the newest month better."""
    return retrain_and_release(
        _load_sales(spark, args), _load_feed(spark, args), args.model, args.settings
    )


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast planned days with a saved model, and store the result as CSV."""
    model = DemandModel.load(spark, args.model)
    sales = _load_sales(spark, args)
    rules = args.settings.rules
    layout = args.settings.layout
    return batch_forecast(
        model, args.plans, sales, args.predictions, rules, layout
    ).rows


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the stores' new days and corrections into a running copy of the sales."""
    sales = _load_sales(spark, args)
    feed = _load_feed(spark, args)
    return upsert_sales(
        sales, feed, args.merged, args.quarantine, args.settings.rules
    ).rows


def revisions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a feed to the history of delivered figures, and show their versions."""
    history = RevisionHistory(spark, args.root, args.settings.rules)
    history.load(_load_feed(spark, args))
    return history.as_of(args.moment) if args.moment else history.versions()


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive uploads, and compare overlapping history files row by row."""
    return reconcile_uploads(
        read_uploads(spark, args.uploads), args.root, args.settings
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a result current as Parquet files of deliveries, or of planned days, arrive."""
    root = args.root
    rules = args.settings.rules
    splits = args.settings.splits
    match args.stream:
        case "latest-figures":
            job = LatestDeliveries(spark, root, rules)
        case "store-units":
            job = DailyStoreUnits(spark, root, rules)
        case "feed-quality":
            job = FeedQuality(spark, root, rules)
        case "clean-rows":
            job = CleanFeed(_load_sales(spark, args), root, rules)
        case "trends":
            job = LiveTrends(_load_sales(spark, args), root, rules)
        case "forecast-errors":
            job = DailyForecastErrors(_load_sales(spark, args), root, splits, rules)
        case "forecasts":
            job = ForecastRequests(
                _load_sales(spark, args),
                _get_required_option(args, "model"),
                root,
                rules,
            )
    job.start(
        stream_files(spark, args.inbox, job.source_schema), args.every
    ).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query, with the default settings, over a data folder."""
    rows = all_queries()[args.name](spark, args.data)
    return overwrite_parquet(rows, args.output) if args.output else rows


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    parser.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULT_SETTINGS,
        help="TOML file with the CSV layout, cleaning rules, split dates and forest size",
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, **locations: str) -> argparse.ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(command=command)
        for name, meaning in locations.items():
            options.add_argument(f"--{name}", required=True, help=meaning)
        return options

    add(
        run,
        uploads="folder of uploaded files",
        root="folder for all output",
        table=_TABLE_HELP,
    )
    add(
        clean,
        history="folder of CSV history files",
        sales=_SALES_HELP,
        table=_TABLE_HELP,
    )
    add(report, sales=_SALES_HELP, table=_TABLE_HELP, reports="folder for the reports")
    add(train, sales=_SALES_HELP, model="folder for the model")
    add(
        forecast,
        model="folder of a saved model",
        sales=_SALES_HELP,
        plans="CSV file or folder of planned days",
        predictions="folder for the forecasts",
    )
    add(
        merge,
        sales=_SALES_HELP,
        feed=_FEED_HELP,
        merged="folder of the running copy",
        quarantine="folder for deliveries without a usable key",
    )
    add(
        retrain,
        sales=_SALES_HELP,
        feed=_FEED_HELP,
        model="folder of the model's versions",
    )
    add(reconcile, uploads="folder of uploaded files", root="folder for all output")

    options = add(revisions, feed=_FEED_HELP, root="folder of the history")
    options.add_argument(
        "--moment",
        type=datetime.fromisoformat,
        help="show only what was known at this ISO time",
    )

    options = add(
        follow, inbox="folder where the files arrive", root="folder for all output"
    )
    options.add_argument("stream", choices=STREAMS)
    options.add_argument(
        "--sales", help=f"{_SALES_HELP}, for the streams that start from them"
    )
    options.add_argument("--model", help="folder of a saved model, for forecasts")
    options.add_argument(
        "--every", help='such as "5 minutes"; without it, stop once caught up'
    )

    options = add(query, data="folder of the Parquet tables")
    options.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    options.add_argument("--output", help="folder for the whole result, as Parquet")
    return parser


def _get_required_option(args: argparse.Namespace, option: str) -> str:
    return getattr(args, option) or sys.exit(
        f"the stream {args.stream} needs --{option}"
    )


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_sales(spark, _get_required_option(args, "sales"), args.settings.layout)


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(args.feed)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args.command(build_session(args.master), args).show(args.show, truncate=False)
