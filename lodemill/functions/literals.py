"""Array literals whose values are sent to the JVM in a single call, regardless of length."""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literals(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from ``values`` without losing precision."""
    return string_literals(repr(float(value)) for value in values).cast("array<double>")


def string_literals(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal by joining and splitting on a delimiter that none of the values contains."""
    values = list(values)
    used_chars = set("".join(values))
    delimiter = next(
        chr(code_point)
        for code_point in itertools.count(0xE000)
        if chr(code_point) not in used_chars
    )
    return F.slice(F.split(F.lit(delimiter.join(values)), delimiter), 1, len(values))
