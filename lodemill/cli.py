"""Command-line interface. Argument names match the parameters of each command's handler."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lodemill import commands
from lodemill.cover import job as cover_job
from lodemill.deliveries.quality import FORMATS
from lodemill.linkage import job as linkage_job
from lodemill.music import job as music_job
from lodemill.session import build_session
from lodemill.streaming.inputs import Inbox
from lodemill.traffic import job as traffic_job
from lodemill.wiki import job as wiki_job
from lodemill.wiki import search as wiki_search

_MAX_DISPLAY_ROWS = 20
_MAX_COLUMN_WIDTH = 40

_OPTIONS = {
    "--seed": {"type": int, "help": "seed of everything that is random"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--thresholds": {
        "type": float,
        "nargs": "+",
        "help": "score thresholds to report on",
    },
    "--user-id": {"type": int, "help": "the user to report on"},
    "--artist-ids": {
        "type": int,
        "nargs": "+",
        "help": "artists to look up in the catalogue",
    },
    "--cluster-counts": {
        "type": int,
        "nargs": "+",
        "help": "the values of k to compare",
    },
    "--dictionary": {
        "help": "word forms and their lemmas, as a tab-separated file or a .parquet table"
    },
    "--vocabulary-size": {
        "type": int,
        "help": "how many of the commonest terms to keep",
    },
    "--initial": {
        "help": "Parquet rows to start the table from, if it does not exist yet"
    },
    "--output": {
        "help": "a new folder for the result, and for the tables and models made on the way"
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'; else catch up and stop"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodemill", description="Data mining jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, /, *arguments: str, **choices: Sequence[str]
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__.splitlines()[0],
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            if argument in choices:
                subparser.add_argument(
                    argument,
                    choices=choices[argument],
                    metavar=argument,
                    help="%(choices)s",
                )
            else:
                subparser.add_argument(argument, **_OPTIONS.get(argument, {}))

    add_command("linkage", linkage_job.run, "source", "output", "--thresholds")
    add_command(
        "recommend",
        music_job.run,
        "folder",
        "output",
        "--user-id",
        "--artist-ids",
        "--seed",
        "--strict",
    )
    add_command("cover", cover_job.run, "source", "output", "--seed")
    add_command(
        "cluster", traffic_job.run, "source", "output", "--cluster-counts", "--seed"
    )
    add_command(
        "tfidf",
        wiki_job.run,
        "dump",
        "stop_words",
        "output",
        "--dictionary",
        "--vocabulary-size",
    )
    add_command(
        "search",
        wiki_search.run,
        "dump",
        "stop_words",
        "output",
        "--dictionary",
        "--vocabulary-size",
    )
    add_command(
        "query",
        commands.query,
        "name",
        "data_dir",
        "--output",
        name=list(commands.discover_queries()),
    )
    add_command(
        "ingest",
        commands.ingest,
        "kind",
        "source",
        "output",
        "--strict",
        kind=list(FORMATS),
    )
    add_command("classify", commands.classify, "model", "source", "output")
    add_command("merge-pairs", commands.merge_pairs, "source", "table", "--initial")
    add_command(
        "merge-plays", commands.merge_plays, "source", "aliases", "table", "--initial"
    )

    streaming_args = ("inbox", "output", "--interval", "--files-per-batch")
    add_command("watch-pair-crosstab", commands.watch_pair_crosstab, *streaming_args)
    add_command("watch-pair-links", commands.watch_pair_links, *streaming_args)
    add_command("watch-plays", commands.watch_plays, *streaming_args, "aliases")
    add_command("watch-labels", commands.watch_labels, *streaming_args)
    add_command("watch-alerts", commands.watch_alerts, *streaming_args, "history")
    add_command("watch-centres", commands.watch_centres, *streaming_args, "history")
    add_command(
        "watch-terms",
        commands.watch_terms,
        *streaming_args,
        "stop_words",
        "--dictionary",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of each table it returns."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    if "inbox" in arguments:
        trigger_options = {
            name: arguments.pop(name)
            for name in ("interval", "files_per_batch")
            if name in arguments
        }
        arguments["inbox"] = Inbox(arguments["inbox"], **trigger_options)
    for name, df in handler(spark or build_session(), **arguments).items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, _MAX_COLUMN_WIDTH)
