"""Command-line interface with one subcommand per job.

Paths may be on any file system that Spark can access. An input path ending in ``.parquet`` is read
as a table; any other input path holds the raw CSV or JSON files.
"""

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from abasto.errors import AbastoError, ConfigurationError
from abasto.models.boosting import DEFAULT_SETTINGS, Settings, load_model
from abasto.models.ensemble import load_ensemble
from abasto.models.tuning import DEFAULT_SEARCH, Search
from abasto.operators.cleaning import DEFAULT_RULES, CleaningRules
from abasto.operators.panel import build_panel
from abasto.plans import chain, cleaning, forecasting, incremental, training
from abasto.plans.training import DEFAULT_FEATURES, FeatureRules
from abasto.queries.registry import QUERIES, STREAMS
from abasto.session import build_session, checkpoint, get_shuffle_partitions
from abasto.sources.database import Database
from abasto.sources.exports import read_deliveries, read_raw_sales
from abasto.sources.outputs import VersionedOutput, resolve_input_path
from abasto.sources.requests import read_forecast_requests
from abasto.sources.tables import (
    SCHEMAS,
    OrderTables,
    read_order_tables,
    read_parquet,
    stream_order_tables,
    stream_table,
)
from abasto.streaming import current_orders, serving

# Connection settings come from the environment, because CLI arguments are visible to other users.
DB_URL_ENV_VAR = "ABASTO_DB_URL"
DB_PROPERTY_ENV_VARS = {"user": "ABASTO_DB_USER", "password": "ABASTO_DB_PASSWORD"}


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean an export with a single schema into a Parquet table of sale lines."""
    cleaning.clean_table(
        _read_export(spark, args), args.output, _build_cleaning_rules(args)
    )


def clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean delivered CSV files with varying schemas and write the result as CSV."""
    deliveries = _read_table_or_files(
        spark, args.deliveries, "sales_csv_files", read_deliveries
    )
    cleaning.clean_files(deliveries, args.output, _build_cleaning_rules(args))


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, fit and save a demand model, and report its holdout metrics."""
    training.train(
        _read_sales(spark, args),
        args.output,
        _build_search_config(args),
        _build_feature_rules(args),
        args.resume,
    )


def publish_model(spark: SparkSession, args: Namespace) -> None:
    """Fit a leak-free model, validate its saved trees, and publish it for the forecast jobs."""
    panel = build_panel(_read_sales(spark, args), args.more_than)
    training.publish_model(
        panel, args.output, _load_model_settings(spark, args), args.seed
    )


def compare_windows(spark: SparkSession, args: Namespace) -> None:
    """Compare the holdout accuracy of leak-free models across rolling window sizes."""
    panel = build_panel(_read_sales(spark, args), args.more_than)
    training.compare_windows(
        panel, args.output, _load_model_settings(spark, args), args.seed, args.windows
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Generate multi-day forecasts for a batch of requests."""
    model = load_ensemble(spark, args.model)
    forecasting.answer(
        _read_requests(spark, args), _read_orders(spark, args), model, args.output
    )


def forecast_latest(spark: SparkSession, args: Namespace) -> None:
    """Predict the next quantity for every product with order history."""
    forecasting.predict_latest(
        _read_orders(spark, args), load_ensemble(spark, args.model), args.output
    )


def forecast_catalog(spark: SparkSession, args: Namespace) -> None:
    """Forecast daily demand for every regularly sold product."""
    model = load_ensemble(spark, args.model)
    forecasting.forecast_catalog(
        _read_sales(spark, args), model, args.output, args.days, args.more_than
    )


def run_chain(spark: SparkSession, args: Namespace) -> None:
    """Clean, train and forecast, resuming an unfinished run with the same id."""
    inputs = (
        _read_export(spark, args),
        _read_requests(spark, args),
        _read_orders(spark, args),
    )
    chain.sales_to_forecasts(
        *inputs,
        args.output,
        args.id,
        _build_cleaning_rules(args),
        _build_feature_rules(args),
        _build_search_config(args),
    )


def snapshot_orders(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the order tables from the database at ABASTO_DB_URL."""
    if DB_URL_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"Set {DB_URL_ENV_VAR} to the JDBC URL of the order database"
        )
    properties = {
        key: os.environ[env_var]
        for key, env_var in DB_PROPERTY_ENV_VARS.items()
        if env_var in os.environ
    }
    tables = dict(zip(OrderTables._fields, args.tables, strict=True))
    database = Database(
        os.environ[DB_URL_ENV_VAR], properties, tables, args.connections
    )
    forecasting.snapshot_orders(spark, database, args.output)


def merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of sale lines into the stored daily sales; idempotent per id."""
    incremental.merge_sales(_read_sales(spark, args), args.output, args.id)


def refresh_panel(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of sale lines into the stored demand panel; idempotent per id."""
    incremental.refresh_panel(
        _read_sales(spark, args), args.output, args.id, args.more_than
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job over a data folder."""
    STREAMS[args.job](spark, args.data, args.output, args.interval)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish a model whenever sale lines arrive in a data folder."""
    sales = stream_table(spark, args.data, "sales_history")
    serving.retrain_on_arrival(
        sales,
        args.output,
        _load_model_settings(spark, args),
        _build_feature_rules(args),
        args.seed,
        args.interval,
    ).awaitTermination()


def serve(spark: SparkSession, args: Namespace) -> None:
    """Serve requests streamed from a data folder, each with the latest published model."""
    requests = stream_table(spark, args.data, "forecast_requests")
    orders = _read_orders(spark, args)
    model = serving.NewestModel(spark, args.models)
    serving.serve_requests(
        requests, orders, model, args.output, args.interval
    ).awaitTermination()


def serve_live(spark: SparkSession, args: Namespace) -> None:
    """Like serve, but also stream the orders from the same data folder."""
    requests = stream_table(spark, args.data, "forecast_requests")
    orders = stream_order_tables(spark, args.data, paced=False)
    current_orders.serve_from_current_orders(
        requests,
        orders,
        serving.NewestModel(spark, args.models),
        args.output,
        args.interval,
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query over a data folder; show its first rows or store the full result."""
    result = QUERIES[args.name](spark, args.data)
    if args.store:
        VersionedOutput(spark, args.store).replace(args.name, result)
    else:
        result.show(truncate=False)


def _option(default: float | tuple, text: str) -> dict:
    if isinstance(default, tuple):
        type_kwargs = {"type": type(default[0]), "nargs": len(default)}
    else:
        type_kwargs = {"type": type(default)}
    return {**type_kwargs, "default": default, "help": f"{text} (default: %(default)s)"}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


ARGUMENTS = {
    "export": {"help": "a table of export lines, or CSV files that share one header"},
    "deliveries": {"help": "a table of delivered files, or a folder of CSV files"},
    "sales": {
        "help": "a cleaning job's output, a clean CSV file or a table of sale lines"
    },
    "requests": {
        "help": "a table of requests, or a folder with one JSON body per file"
    },
    "orders": {"help": "a folder with the three order tables, or a snapshot's output"},
    "model": {"help": "a training job's output or a table of trees"},
    "models": {"help": "the output of training or retraining"},
    "data": {"help": "a folder of tables"},
    "output": {"help": "the folder that the job publishes to"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of %(choices)s"},
    "job": {"choices": STREAMS, "metavar": "job", "help": "one of %(choices)s"},
    "--id": {
        "required": True,
        "help": "names the run or load: letters, digits, dots, hyphens",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no CSV field holds a line break",
    },
    "--iqr-multiplier": _option(
        DEFAULT_RULES.iqr_multiplier, "reach of the outlier fences"
    ),
    "--min-lines": _option(
        DEFAULT_RULES.min_lines, "fewest lines that a kept product has"
    ),
    "--whole-words": {
        "action": "store_true",
        "help": "read pack clauses as whole words only",
    },
    "--date-layouts": _option(DEFAULT_RULES.date_layouts, "how dates are written")
    | {"nargs": "+"},
    "--windows": _option(training.WINDOWS, "days that rolling features cover")
    | {"nargs": "+"},
    "--more-than": _option(
        DEFAULT_FEATURES.more_than, "lines that a modelled product exceeds"
    ),
    "--holdout-days": _option(
        DEFAULT_FEATURES.holdout_days, "last days kept for evaluation"
    ),
    "--leak-free": {
        "action": "store_true",
        "help": "take features from earlier days only",
    },
    "--seed": _option(DEFAULT_SEARCH.seed, "seed of the search and of every fit"),
    "--trials": _option(DEFAULT_SEARCH.trials, "sets of settings to try"),
    "--trees": _option(DEFAULT_SEARCH.tree_count, "fewest and most trees"),
    "--depth": _option(DEFAULT_SEARCH.max_depth, "least and greatest tree depth"),
    "--resume": {
        "metavar": "ID",
        "help": "keep finished fits under this id, and skip those kept",
    },
    "--like": {"help": "a training job's output, whose tuned settings to fit with"},
    "--days": _option(30, "days to forecast"),
    "--tables": _option(
        OrderTables._fields, "the database's names for lines, orders and products"
    ),
    "--connections": _option(Database.connections, "most connections per table"),
    "--interval": {"help": 'keep running, with a batch this often, such as "1 minute"'},
    "--store": {"help": "the folder to publish the result to"},
    "--conf": {
        "type": _setting,
        "action": "append",
        "help": "a Spark setting, as key=value",
    },
}

_CLEANING_OPTIONS = "--iqr-multiplier --min-lines --whole-words --date-layouts"
_FITTING_OPTIONS = "--more-than --holdout-days --leak-free --seed"
_TRAINING_OPTIONS = f"{_FITTING_OPTIONS} --trials --trees --depth"

COMMANDS = {
    clean: f"export output --single-line {_CLEANING_OPTIONS}",
    clean_files: f"deliveries output {_CLEANING_OPTIONS}",
    train: f"sales output {_TRAINING_OPTIONS} --resume",
    publish_model: "sales output --like --more-than --seed",
    compare_windows: "sales output --windows --like --more-than --seed",
    forecast: "requests orders model output",
    forecast_latest: "orders model output",
    forecast_catalog: "sales model output --days --more-than",
    run_chain: f"export requests orders output --id --single-line {_CLEANING_OPTIONS} {_TRAINING_OPTIONS}",
    snapshot_orders: "output --tables --connections",
    merge_sales: "sales output --id",
    refresh_panel: "sales output --id --more-than",
    stream: "job data output --interval",
    retrain: f"data output --like {_FITTING_OPTIONS} --interval",
    serve: "data orders models output --interval",
    serve_live: "data models output --interval",
    query: "name data --store",
}


def build_parser() -> ArgumentParser:
    """Build the parser for all ``COMMANDS``; each subcommand stores its handler in ``run``."""
    parser = ArgumentParser("abasto", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments.split(), "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; on an ``AbastoError``, print a one-line message and return 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("abasto").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(args.conf or ())
    )
    try:
        args.run(spark, args)
    except AbastoError as error:
        print(f"abasto: {error}", file=sys.stderr)
        return 1
    return 0


def _read_table_or_files(
    spark: SparkSession,
    path: str,
    table: str,
    read_files: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, SCHEMAS[table], f"Table {table}")
    return read_files(spark, path)


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    def read_csv(spark: SparkSession, path: str) -> DataFrame:
        if args.single_line:
            return read_raw_sales(spark, path, multi_line=False)
        # Multi-line CSV is not splittable, so repartition it and checkpoint to read it only once.
        return checkpoint(
            read_raw_sales(spark, path).repartition(get_shuffle_partitions(spark))
        )

    return _read_table_or_files(spark, args.export, "raw_sales", read_csv)


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table_or_files(
        spark, args.requests, "forecast_requests", read_forecast_requests
    )


def _read_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    return cleaning.read_clean_output(spark, args.sales)


def _read_orders(spark: SparkSession, args: Namespace) -> OrderTables:
    return read_order_tables(
        spark, resolve_input_path(spark, args.orders, forecasting.TABLES_PART)
    )


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    date_formats = tuple(args.date_layouts)
    return CleaningRules(
        args.iqr_multiplier, args.min_lines, args.whole_words, date_formats
    )


def _build_feature_rules(args: Namespace) -> FeatureRules:
    return FeatureRules(
        args.more_than, args.holdout_days, include_current=not args.leak_free
    )


def _load_model_settings(spark: SparkSession, args: Namespace) -> Settings:
    return load_model(spark, args.like).settings if args.like else DEFAULT_SETTINGS


def _build_search_config(args: Namespace) -> Search:
    return Search(args.trials, tuple(args.trees), tuple(args.depth), seed=args.seed)
