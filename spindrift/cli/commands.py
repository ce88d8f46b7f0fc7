"""CLI command handlers. Each resolves its inputs from the options and runs one library job."""

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spindrift.catalog import QUERIES, QUERIES_BY_TOPIC, get_docstring_summary
from spindrift.cli import options
from spindrift.cli.options import Request
from spindrift.findings import get_report
from spindrift.jobs import (
    analysis,
    listed_files,
    loading,
    replay,
    storm_ahead,
    training,
)
from spindrift.jobs.history import CurrentHistory
from spindrift.models.classifiers import ENSEMBLES, LatestModelScorer
from spindrift.models.export import build_node_table
from spindrift.sources.storms import with_storm_hour
from spindrift.streaming import alerts, daily_wind, forecast, publisher, reports, scorer
from spindrift.streaming.running import run_until_stopped

CommandHandler = Callable[[Request], None]
OptionGroup = Callable[[ArgumentParser], None]

RAW_TRAINING_OPTIONS = (
    options.station_files,
    options.storm_files,
    options.cleaning,
    options.labelling,
)
FEED_OPTIONS = (options.snapshot_files, options.watched_stations)
POLL_INTERVAL_OPTION = partial(options.pace, seconds=publisher.POLL_SECONDS)

# Maps each incrementally updated table to the factory that opens it in an output directory.
CURRENT_TABLES = {
    "history": CurrentHistory,
    "windows": scorer.window_table,
    "reports": reports.report_table,
    "conditions": reports.conditions_table,
    "alerts": alerts.alert_table,
    "periods": alerts.period_table,
    "days": daily_wind.day_table,
}


@dataclass(frozen=True)
class Command:
    """A command's handler and the option groups it accepts."""

    run: CommandHandler
    options: tuple[OptionGroup, ...]


COMMANDS: dict[str, Command] = {}


def command(
    name: str, *option_groups: OptionGroup
) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function in COMMANDS."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(handler, option_groups)
        return handler

    return register


def register_job(
    name: str, *option_groups: OptionGroup
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a command that also accepts --data and requires --output."""
    return command(name, options.data, options.output, *option_groups)


def _query_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command list"
    )


def _current_table(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=CURRENT_TABLES)
    parser.add_argument("folder", help="the --output of the job that keeps the table")


def _history_source(parser: ArgumentParser) -> None:
    parser.add_argument("source", choices=("readings", "files"), help="what to merge")


def _ensembles(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ensembles",
        nargs="+",
        choices=ENSEMBLES,
        default=list(ENSEMBLES),
        help="default: all",
    )


def _export_paths(parser: ArgumentParser) -> None:
    parser.add_argument("models", help="the --output of train or refresh")
    parser.add_argument("table", help="where to write the new Parquet table")


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which the station files arrive")


def _print_scores(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--print", action="store_true", help="also print some rows of each batch"
    )


@command("list")
def list_queries(ctx: Request) -> None:
    """List the queries by topic."""
    lines = []
    for topic, queries in QUERIES_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {query.__name__:34} {get_docstring_summary(query)}"
                for query in queries
            ),
        ]
    print("\n".join(lines))


@command("query", _query_name, options.data, options.display)
def run_query(ctx: Request) -> None:
    """Run one query on the stored tables, print or save its rows, and print its report."""
    data_dir = ctx.data_dir
    result_df = QUERIES[ctx.options.name](ctx.spark, data_dir)
    _output_result(result_df, ctx)
    for name, value in get_report(result_df).items():
        if isinstance(value, DataFrame):
            print(f"{name}:")
            value.show(ctx.options.rows, truncate=False)
        else:
            print(f"{name}: {value}")


@command("show", _current_table, options.display)
def show_table(ctx: Request) -> None:
    """Print or save the current rows of an incrementally updated table."""
    table = CURRENT_TABLES[ctx.options.table](ctx.spark, ctx.options.folder)
    _output_result(table.read(), ctx)


@register_job("load-stations", options.station_files)
def load_stations(ctx: Request) -> None:
    """Parse station files into one typed table, quarantining invalid lines."""
    loading.load_station_files(ctx.station_lines(), ctx.output_dir)


@register_job("load-listed", _landing, options.wanted_files)
def load_listed(ctx: Request) -> None:
    """Load the latest delivery of each listed station file and report missing files."""
    expected_files = ctx.listed_files()
    listed_files.load_listed_files(expected_files, ctx.options.landing, ctx.output_dir)


@register_job("load-storms", options.storm_files)
def load_storms(ctx: Request) -> None:
    """Parse storm exports into one typed table."""
    loading.load_storm_files(ctx.storm_exports(), ctx.output_dir)


@register_job("load-snapshots")
def load_snapshots(ctx: Request) -> None:
    """Parse the archive of polled snapshots into one typed table."""
    loading.load_snapshot_archive(ctx.table("feed_snapshots"), ctx.output_dir)


@register_job("merge", _history_source, options.station_files)
def merge(ctx: Request) -> None:
    """Upsert readings or station files into the history table, keyed by station and time."""
    history = CurrentHistory(ctx.spark, ctx.output_dir)
    if ctx.options.source == "readings":
        history.merge_readings(ctx.table("readings"))
    else:
        history.merge_files(ctx.station_lines())


@register_job("wind", options.station_files, options.wanted_files, options.cleaning)
def wind(ctx: Request) -> None:
    """Analyse wind data in station files: daily means, anomalies, trend and seasonality."""
    lines = ctx.station_lines()
    expected_files = ctx.wanted_files()
    analysis.analyse_wind(lines, expected_files, ctx.output_dir, ctx.cleaning_rules())


@register_job("waves", options.station_files, options.wanted_files, options.cleaning)
def waves(ctx: Request) -> None:
    """Analyse wave data in station files: daily means and anomalies."""
    lines = ctx.station_lines()
    expected_files = ctx.wanted_files()
    analysis.analyse_waves(lines, expected_files, ctx.output_dir, ctx.cleaning_rules())


@register_job("label", *RAW_TRAINING_OPTIONS)
def label(ctx: Request) -> None:
    """Build the labelled training set from station files and storm exports."""
    lines = ctx.station_lines()
    exports = ctx.storm_exports()
    training.build_training_set(lines, exports, ctx.output_dir, ctx.training_rules())


@register_job("train", *RAW_TRAINING_OPTIONS, _ensembles)
def train(ctx: Request) -> None:
    """Train, compare and save the storm classifiers from station files and storm exports."""
    lines = ctx.station_lines()
    exports = ctx.storm_exports()
    ensembles = {name: ENSEMBLES[name] for name in ctx.options.ensembles}
    training.train_models(
        lines, exports, ctx.output_dir, ensembles, ctx.training_rules()
    )


@register_job("refresh")
def refresh(ctx: Request) -> None:
    """Retrain the forest on the stored history; running scorers switch to it."""
    storms = with_storm_hour(ctx.table("storm_events"))
    training.refresh_forest(ctx.table("readings"), storms, ctx.output_dir)


@register_job("storm-ahead")
def forecast_ahead(ctx: Request) -> None:
    """Train and evaluate a forest that predicts storm onset within six hours."""
    storms = with_storm_hour(ctx.table("storm_events"))
    storm_ahead.train_storm_ahead(ctx.table("readings"), storms, ctx.output_dir)


@command("export-forest", _export_paths)
def export_forest(ctx: Request) -> None:
    """Export the latest trained forest as a node table, for use as forest_nodes."""
    forest = LatestModelScorer(ctx.spark, ctx.options.models).current()
    build_node_table(ctx.spark, forest).write.parquet(ctx.options.table)


@command("replay", options.data, options.channel, options.message_keys)
def replay_history(ctx: Request) -> None:
    """Replay the stored readings as live messages."""
    channel = ctx.channel(ctx.options.keyed)
    replay.replay_readings(ctx.table("readings"), channel)


@register_job(
    "publish",
    *FEED_OPTIONS,
    options.channel,
    options.message_keys,
    POLL_INTERVAL_OPTION,
)
def publish(ctx: Request) -> None:
    """Publish the watched stations' reports from polled snapshots as JSON messages."""
    inputs = ctx.snapshots(), ctx.watched_stations(), ctx.channel(ctx.options.keyed)
    run_until_stopped(
        publisher.start_publisher(*inputs, ctx.output_dir, ctx.every_seconds)
    )


@register_job("score", options.channel, options.model, options.pace, _print_scores)
def score(ctx: Request) -> None:
    """Score live messages with the latest model."""
    inputs = ctx.messages(), ctx.scorer(), ctx.output_dir, ctx.every_seconds
    run_until_stopped(scorer.start_scorer(*inputs, show=ctx.options.print))


@register_job("decode", options.channel, options.pace)
def decode(ctx: Request) -> None:
    """Decode live messages into a typed table, with a status for each message."""
    messages = ctx.messages()
    run_until_stopped(scorer.start_decoder(messages, ctx.output_dir, ctx.every_seconds))


@register_job("monitor", options.channel, options.model, options.pace)
def monitor(ctx: Request) -> None:
    """Maintain the windows table: five-minute counts of messages, rejects and predicted storms."""
    inputs = ctx.messages(), ctx.scorer(), ctx.output_dir, ctx.every_seconds
    run_until_stopped(scorer.start_score_monitor(*inputs))


@register_job("reports", options.snapshot_files, options.pace)
def distinct_reports(ctx: Request) -> None:
    """Maintain the reports table: deduplicated station reports from the feed."""
    inputs = ctx.snapshots(), ctx.output_dir, ctx.every_seconds
    run_until_stopped(reports.start_report_history(*inputs))


@register_job("conditions", options.snapshot_files, options.pace)
def latest_conditions(ctx: Request) -> None:
    """Maintain the conditions table: the latest report for each station."""
    inputs = ctx.snapshots(), ctx.output_dir, ctx.every_seconds
    run_until_stopped(reports.start_latest_conditions(*inputs))


@register_job("alerts", *FEED_OPTIONS, options.model, options.pace)
def storm_alerts(ctx: Request) -> None:
    """Maintain the alerts table: one storm alert per watched station and report time."""
    inputs = ctx.snapshots(), ctx.watched_stations(), ctx.scorer()
    run_until_stopped(alerts.start_alerts(*inputs, ctx.output_dir, ctx.every_seconds))


@register_job("periods", options.snapshot_files, options.model, options.pace)
def alert_periods(ctx: Request) -> None:
    """Maintain the periods table: each station's consecutive alerts merged into periods."""
    inputs = ctx.snapshots(), ctx.scorer(), ctx.output_dir, ctx.every_seconds
    run_until_stopped(alerts.start_alert_periods(*inputs))


@register_job("daily-wind", options.pace)
def wind_days(ctx: Request) -> None:
    """Maintain the days table: daily wind means and anomalies, updated as readings arrive."""
    inputs = ctx.stream("readings"), ctx.output_dir, ctx.every_seconds
    run_until_stopped(daily_wind.start_daily_wind(*inputs))


@register_job("forecast", options.station_files, options.storm_files, *FEED_OPTIONS)
def whole_forecast(ctx: Request) -> None:
    """Train a forest, then publish and score the available snapshots."""
    training_inputs = ctx.station_lines(), ctx.storm_exports()
    feed_inputs = ctx.snapshots(), ctx.watched_stations()
    forecast.run_forecast(*training_inputs, *feed_inputs, ctx.output_dir).show(
        truncate=False
    )


def _output_result(df: DataFrame, ctx: Request) -> None:
    if ctx.options.sort:
        df = df.sort(*ctx.options.sort)
    if ctx.options.explain:
        df.explain("formatted")
    elif ctx.options.save:
        df.write.parquet(ctx.options.save)
    else:
        df.show(ctx.options.rows, truncate=False)
