"""CLI for the training data operators. Each command's arguments are derived from its function signature."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodemill.llm import commands
from lodemill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its output."""
    parser = argparse.ArgumentParser(
        prog="lodemill.llm", description="Training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, func in inspect.getmembers(commands, inspect.isfunction):
        if func.__module__ == commands.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=func.__doc__, description=func.__doc__
            )
            subparser.set_defaults(run=func)
            for parameter in [*inspect.signature(func).parameters.values()][1:]:
                is_option = parameter.default is not parameter.empty
                arg_name = (
                    f"--{parameter.name.replace('_', '-')}"
                    if is_option
                    else parameter.name
                )
                subparser.add_argument(
                    arg_name, type=parameter.annotation, default=argparse.SUPPRESS
                )
    arguments = vars(parser.parse_args(argv))
    arguments.pop("run")(spark or build_session(), **arguments).show()


if __name__ == "__main__":
    main()
