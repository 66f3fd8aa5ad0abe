"""Record linkage queries over a data directory containing the ``record_pairs`` and ``pair_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.linkage import job, pairs
from lodemill.operators import profiling, thresholds
from lodemill.plans.local import empty_if_no_training_data
from lodemill.plans.storage import materialize, get_output_path
from lodemill.sources.lines import drop_header_lines, preview_lines, read_lines
from lodemill.sources.tables import read_table, table_path, write_table
from lodemill.sources.versions import Versions

SWEEP_THRESHOLDS = tuple(step / 4 for step in range(4 * len(pairs.SCORED_FIELDS) + 1))


def _read_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_pairs")


def _read_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "pair_lines"))


def linkage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linkage job on the input files and return its crosstab of thresholds against ground-truth labels."""
    return job.run(
        spark, table_path(data_dir, "pair_lines"), get_output_path(spark, "linkage_job")
    )["crosstab"]


def pair_lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw input lines with all headers removed."""
    return drop_header_lines(
        _read_pair_lines(spark, data_dir), pairs.HEADER_MARKER
    ).select("file_name", "line")


def pair_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten input lines before and after dropping headers, to check the format before parsing."""
    return preview_lines(_read_pair_lines(spark, data_dir), pairs.HEADER_MARKER)


def pairs_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each input field to detect schema drift."""
    return pairs.infer_schema(_read_pair_lines(spark, data_dir))


def pairs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input files into a typed table and quarantine malformed lines."""
    return pairs.PAIR_FORMAT.ingest(
        _read_pair_lines(spark, data_dir), get_output_path(spark, "pairs_ingest")
    ).drop("file_name")


def pair_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored pairs, in total and by ``is_match``."""
    return pairs.count_matches(_read_stored_pairs(spark, data_dir))


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min and max for each numeric field in long format. Also writes the wide format."""
    summary = materialize(
        profiling.summarize(_read_stored_pairs(spark, data_dir), pairs.NUMERIC_FIELDS)
    )
    write_table(
        profiling.summary_to_wide(summary, pairs.NUMERIC_FIELDS),
        get_output_path(spark, "pair_profile/wide"),
    )
    return profiling.summary_to_long(summary)


def pair_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics of :func:`pair_profile` with one column per field."""
    summary = profiling.summarize(
        _read_stored_pairs(spark, data_dir), pairs.NUMERIC_FIELDS
    )
    return profiling.summary_to_wide(summary, pairs.NUMERIC_FIELDS)


def pair_field_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each comparison field for matches and non-matches, to help select fields for scoring."""
    return pairs.compute_field_separation(_read_stored_pairs(spark, data_dir))


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored pair and flag whether it meets the link threshold."""
    scored = _read_stored_pairs(spark, data_dir).withColumn(
        "score", pairs.match_score()
    )
    return scored.select(
        *pairs.ID_FIELDS,
        "score",
        (F.col("score") >= pairs.LINK_THRESHOLD).alias("above"),
        "is_match"
    )


def pair_threshold_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored matches and non-matches above and below the strict and lenient thresholds."""
    return pairs.build_threshold_crosstab(_read_stored_pairs(spark, data_dir))


def pair_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 over the full score range in steps of 0.25, for threshold tuning."""
    return thresholds.with_precision_and_recall(
        pairs.count_by_threshold(_read_stored_pairs(spark, data_dir), SWEEP_THRESHOLDS)
    )


def pairs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input lines into the pair table and return all rows with their merge action."""
    table = pairs.pair_table(Versions(spark, get_output_path(spark, "pairs_upsert")))
    table.create(_read_stored_pairs(spark, data_dir))
    table.absorb(_read_pair_lines(spark, data_dir))
    return table.rows()


def linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve records into entities that each represent one person."""
    return pairs.resolve_entities(_read_stored_pairs(spark, data_dir))


def linked_entity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each resolved entity against the ground truth to find false merges and splits."""
    return pairs.evaluate_entities(_read_stored_pairs(spark, data_dir))


@empty_if_no_training_data(
    "id_1 bigint, id_2 bigint, is_match boolean, match_probability double, predicted boolean"
)
def pair_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree and return its predictions for the holdout pairs."""
    return pairs.predict_holdout(_read_stored_pairs(spark, data_dir))
