"""Batch job that ingests record pairs from raw CSV files and evaluates the match score against their labels."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodemill.linkage import pairs
from lodemill.operators import profiling
from lodemill.plans.storage import materialize
from lodemill.sources.lines import preview_lines, read_lines
from lodemill.sources.tables import Tables, write_tables


def run(
    spark: SparkSession,
    source: str,
    output: str,
    thresholds: Sequence[float] = pairs.REPORTED_THRESHOLDS,
) -> Tables:
    """Report how well the match score separates matches from non-matches in a CSV file or directory.

    Writes these tables under ``output`` and returns them:

    - ``pairs``: the parsed pairs, stored alongside the quarantined malformed lines
    - ``line_preview``: the first raw lines, before and after dropping headers
    - ``schema``, ``preview``: the inferred column types and the first pairs
    - ``match_counts``: pair counts, in total and by ``is_match``
    - ``profile_wide``, ``profile_long``: summary statistics for each numeric field
    - ``scores``: the match score of each pair
    - ``crosstab``: match and non-match counts above and below each threshold
    """
    lines = read_lines(spark, source)
    validated_lines = pairs.PAIR_FORMAT.store(
        lines, f"{output}/pairs", spelling_of=pairs.SIMILARITY_FIELDS
    )
    pairs_df = pairs.PAIR_FORMAT.records(validated_lines)
    summary = materialize(profiling.summarize(pairs_df, pairs.NUMERIC_FIELDS))
    reports = {
        "line_preview": preview_lines(lines, pairs.HEADER_MARKER),
        "schema": pairs.infer_stored_schema(validated_lines),
        "preview": profiling.preview_rows(pairs_df, "line_id"),
        "match_counts": pairs.count_matches(pairs_df),
        "profile_wide": profiling.summary_to_wide(summary, pairs.NUMERIC_FIELDS),
        "profile_long": profiling.summary_to_long(summary),
        "scores": pairs_df.select(
            "line_id", *pairs.ID_FIELDS, pairs.match_score().alias("score"), "is_match"
        ),
        "crosstab": pairs.build_threshold_crosstab(pairs_df, thresholds),
    }
    return {"pairs": pairs_df, **write_tables(reports, output)}
