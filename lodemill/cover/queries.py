"""Forest cover queries over the ``cover_plots`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodemill.cover import plots
from lodemill.errors import NoTrainingRowsError
from lodemill.plans.local import empty_if_no_training_data
from lodemill.plans.storage import get_output_path
from lodemill.sources.tables import read_table, write_table, write_tables


def _read_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_plots")


def _read_usable_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.with_split(_read_plots(spark, data_dir).filter(plots.is_usable()))


def cover_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's validation rule violations, for review before training."""
    return plots.find_violations(_read_plots(spark, data_dir))


def cover_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and numeric label per complete plot, writing incomplete plots to a separate table."""
    vectors, incomplete_plots = plots.build_feature_vectors(
        _read_plots(spark, data_dir)
    )
    write_table(
        incomplete_plots, get_output_path(spark, "cover_feature_vectors/incomplete")
    )
    return vectors


def cover_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize terrain features per class to show which ones separate the classes."""
    return plots.profile_classes(_read_plots(spark, data_dir))
