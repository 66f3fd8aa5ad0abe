"""Read text input as rows of ``(line_id, file_name, line)``.

The input can be a text file, a directory of text files, or a ``.parquet`` landing table of raw lines.
``line_id`` is unique and increases in file order. ``line`` is null for landed lines that were unreadable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.plans.layout import ensure_parallelism
from lodemill.plans.numbering import number_runs, top_rows
from lodemill.sources.filesystem import to_uri
from lodemill.sources.tables import is_table

LINES_SCHEMA = "line_id bigint, file_name string, line string"
SPLIT_KEYS = ("file_path", "file_block_start")


def scan_text(
    spark: SparkSession, path: str | list[str], separator: str | None = None
) -> DataFrame:
    """Read text files into a ``line`` column, with each line's ``file_name`` and input split metadata."""
    metadata_cols = [
        F.col("_metadata")[name].alias(name) for name in ("file_name", *SPLIT_KEYS)
    ]
    return spark.read.text(path, lineSep=separator).select(
        *metadata_cols, F.col("value").alias("line")
    )


def read_lines(
    spark: SparkSession, path: str | list[str], whole_names: bool = False
) -> DataFrame:
    """Read lines from text files or a landing table. Text lines are numbered from 1, with files ordered by path.

    With ``whole_names``, ``file_name`` is the full file path, or ``<table URI>/<file name>`` for a landing table.
    """
    if isinstance(path, str) and is_table(path):
        full_path = F.concat(F.lit(f"{to_uri(spark, path)}/"), "file_name")
        lines = spark.read.parquet(path).withColumn("file_path", full_path)
    else:
        lines = number_runs(scan_text(spark, path), SPLIT_KEYS, "line_id")
    file_name = F.col("file_path" if whole_names else "file_name").alias("file_name")
    return ensure_parallelism(lines.select("line_id", file_name, "line"))


def preview_lines(lines: DataFrame, marker: str, limit: int = 10) -> DataFrame:
    """Return the first non-null lines, ranked by ``place``, for the ``raw`` and ``without_headers`` stages."""
    stages = {
        "raw": lines.dropna(subset="line"),
        "without_headers": drop_header_lines(lines, marker),
    }
    raw_df, data_df = (
        top_rows(df, ["line_id"], limit).withColumn("stage", F.lit(name))
        for name, df in stages.items()
    )
    return raw_df.unionByName(data_df).select("stage", "place", "file_name", "line")


def drop_header_lines(lines: DataFrame, marker: str) -> DataFrame:
    """Drop null lines and lines containing ``marker``, including mid-file headers left by concatenating files."""
    return lines.filter(~F.col("line").contains(marker))


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct ``word`` values from a table or files with one word per line, without trimming or case folding."""
    words = (
        spark.read.parquet(path).select("word")
        if is_table(path)
        else spark.read.text(path).toDF("word")
    )
    return words.distinct()
