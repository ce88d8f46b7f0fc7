"""Shared CLI option groups and the context that resolves them to job inputs."""

from argparse import ArgumentParser, Namespace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spindrift.jobs.training import TrainingRules
from spindrift.measures import GENERIC_MISSING_CODES, PER_MEASURE_MISSING_CODES
from spindrift.models.classifiers import (
    ENSEMBLES,
    RANDOM_FOREST,
    LatestModelScorer,
    StormModel,
)
from spindrift.models.saved_forest import SavedForest
from spindrift.models.scoring import Scorer
from spindrift.operators.cleaning import CleaningRules
from spindrift.operators.frames import create_literal_df
from spindrift.session import build_session
from spindrift.sources.messages import Channel, KafkaTopic, MessageFolder
from spindrift.sources.snapshots import stream_snapshot_files
from spindrift.sources.station_files import scan_station_files, wanted_entries
from spindrift.sources.storms import scan_storm_files
from spindrift.sources.tables import SCHEMAS, read_table, stream_table

MISSING_CODES = {"blanket": GENERIC_MISSING_CODES, "own": PER_MEASURE_MISSING_CODES}


class UsageError(Exception):
    """Raised when the options omit an input that the command requires."""


def data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", metavar="DIR", help="folder of the stored Parquet tables"
    )


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="DIR", required=True, help="folder for the results"
    )


def display(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    parser.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="order the rows by these"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet table"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the plan of the last step"
    )


def station_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--station-files",
        nargs="+",
        metavar="PATH",
        help="text files, in place of history_lines",
    )


def wanted_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stations",
        nargs="+",
        metavar="ID",
        help="expected stations, in place of wanted_files",
    )
    parser.add_argument(
        "--years",
        nargs="+",
        type=int,
        help="their expected years (default: the latest month)",
    )


def storm_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--storm-files",
        nargs="+",
        metavar="PATH",
        help="CSV files, in place of storm_exports",
    )


def snapshot_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--snapshot-files",
        metavar="DIR",
        help="one file per poll, in place of feed_snapshots",
    )


def watched_stations(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stations",
        nargs="+",
        metavar="ID",
        help="stations, in place of watch_stations",
    )


def channel(parser: ArgumentParser) -> None:
    channel_group = parser.add_mutually_exclusive_group()
    channel_group.add_argument(
        "--messages", metavar="DIR", help="folder that carries the messages"
    )
    channel_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="topic that carries the messages",
    )


def message_keys(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keyed",
        action="store_true",
        help="write each message's key and a tab before its JSON",
    )


def model(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--models",
        metavar="DIR",
        help="output of train or refresh, in place of forest_nodes",
    )
    source_group.add_argument(
        "--forest",
        metavar="DIR",
        help="a random forest that another Spark program saved",
    )
    parser.add_argument(
        "--model", choices=ENSEMBLES, default=RANDOM_FOREST, help="which one to use"
    )


def cleaning(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--missing-codes",
        choices=MISSING_CODES,
        default="blanket",
        help="erase 99 and 999 in every measure (default), or only each measure's own code",
    )
    parser.add_argument(
        "--min-present",
        type=float,
        default=CleaningRules().min_share,
        metavar="SHARE",
        help="drop measures that fewer rows have (default: %(default)s)",
    )


def labelling(parser: ArgumentParser) -> None:
    flags = {
        "--match-by-hour": "match storms to the whole clock hour, not only to minute 0",
        "--one-example-per-line": "do not repeat a line for each storm that it matches",
        "--keep-copies-together": "never split a line's examples between training and test",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def pace(parser: ArgumentParser, seconds: int = 0) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=int,
        default=seconds,
        metavar="SECONDS",
        help="run a batch this often, until stopped (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )


class Request:
    """Resolves parsed options to job inputs. Raw files, if given, override stored tables."""

    def __init__(self, options: Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"spindrift {self.options.command}")

    @property
    def data_dir(self) -> str:
        if not self.options.data:
            raise UsageError(
                "an input is missing: name it, or the stored tables with --data"
            )
        return self.options.data

    @property
    def output_dir(self) -> str:
        return self.options.output

    @property
    def every_seconds(self) -> int | None:
        return None if self.options.once else self.options.every

    def table(self, name: str) -> DataFrame:
        data_dir = self.data_dir
        return read_table(self.spark, data_dir, name)

    def stream(self, name: str) -> DataFrame:
        data_dir = self.data_dir
        return stream_table(self.spark, data_dir, name)

    def station_lines(self) -> DataFrame:
        paths = self.options.station_files
        return (
            scan_station_files(self.spark, paths)
            if paths
            else self.table("history_lines")
        )

    def listed_files(self) -> DataFrame:
        if self.options.data and not self.options.stations:
            return self.table("wanted_files")
        years = self.options.years or [None]
        station_years = [
            (station, year) for station in self.options.stations or () for year in years
        ]
        return create_literal_df(self.spark, station_years, SCHEMAS["wanted_files"])

    def wanted_files(self) -> DataFrame:
        """Return the listed files plus any individual files passed to --station-files."""
        explicit_files = wanted_entries(self.options.station_files or ())
        return self.listed_files().union(
            create_literal_df(self.spark, explicit_files, SCHEMAS["wanted_files"])
        )

    def storm_exports(self) -> DataFrame:
        paths = self.options.storm_files
        return (
            scan_storm_files(self.spark, paths)
            if paths
            else self.table("storm_exports")
        )

    def snapshots(self) -> DataFrame:
        if self.options.snapshot_files:
            return stream_snapshot_files(self.spark, self.options.snapshot_files)
        return self.stream("feed_snapshots")

    def watched_stations(self) -> DataFrame:
        if not self.options.stations:
            return self.table("watch_stations")
        stations = [(station,) for station in self.options.stations]
        return create_literal_df(self.spark, stations, SCHEMAS["watch_stations"])

    def channel(self, keyed: bool = False) -> Channel:
        if self.options.kafka:
            return KafkaTopic(*self.options.kafka)
        if self.options.messages:
            return MessageFolder(self.options.messages, keyed)
        raise UsageError("name a channel with --messages or --kafka")

    def messages(self) -> DataFrame:
        if self.options.kafka or self.options.messages:
            return self.channel().stream(self.spark)
        return self.stream("feed_messages")

    def scorer(self) -> Scorer:
        if self.options.models:
            return LatestModelScorer(
                self.spark, self.options.models, self.options.model
            )
        if self.options.forest:
            return StormModel.load_bare_forest(self.options.forest)
        return SavedForest.from_nodes(self.table("forest_nodes"))

    def cleaning_rules(self) -> CleaningRules:
        return CleaningRules(
            MISSING_CODES[self.options.missing_codes], self.options.min_present
        )

    def training_rules(self) -> TrainingRules:
        return TrainingRules(
            self.cleaning_rules(),
            match_by_hour=self.options.match_by_hour,
            one_example_per_line=self.options.one_example_per_line,
            keep_copies_together=self.options.keep_copies_together,
        )
