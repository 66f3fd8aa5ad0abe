"""Land plot schema, loading, validation, feature preparation and profiling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodemill.functions.numeric import all_not_null, to_double_array
from lodemill.functions.sampling import TEST, TRAIN, split_side
from lodemill.operators.evaluation import confusion_counts
from lodemill.operators.profiling import summarize
from lodemill.sources.csv import read_by_position
from lodemill.sources.lines import read_lines
from lodemill.sources.records import Field, LineFormat

# Source columns, in order: ten numeric features, two one-hot encoded groups, and the label.
NUMERIC_FEATURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
WILDERNESS_AREAS = tuple(f"wilderness_area_{i}" for i in range(4))
SOIL_TYPES = tuple(f"soil_type_{i}" for i in range(40))
FEATURES = (*NUMERIC_FEATURES, *WILDERNESS_AREAS, *SOIL_TYPES)
LABEL = "cover_type"
CLASSES = range(1, 8)

PLOT_FORMAT = LineFormat(
    fields=tuple(Field(name, "double") for name in (*FEATURES, LABEL)),
    separator=",",
    nulls=("",),
)

ELEVATION_BAND_METRES = 100

# Maps generic evaluation report columns to their plot-specific names.
REPORT_COLUMN_NAMES = {"actual": LABEL, "rows": "plots"}


def load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest a headerless CSV file or directory, using the line number as ``plot_id``. Values may have decimals."""
    return PLOT_FORMAT.ingest(read_lines(spark, source), output).withColumnRenamed(
        "line_id", "plot_id"
    )


def read_with_ids(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(plot_id, features, label, usable)`` from clean headerless CSV files whose first column is the plot id.

    Column types are inferred from the full data. ``features`` is null if any feature is missing.
    """
    plots = read_by_position(spark, source, ["plot_id", *PLOT_FORMAT.names])
    return plots.select(
        F.col("plot_id").cast("bigint"),
        F.when(all_not_null(FEATURES), to_double_array(FEATURES)).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
        is_usable().alias("usable"),
    )


def has_valid_class() -> Column:
    """Return whether the label is in :data:`CLASSES`, or null for an unlabelled plot."""
    return F.col(LABEL).isin(*CLASSES)


def is_usable() -> Column:
    """Return whether a plot has all features and a valid label, as required for training. Never null."""
    return all_not_null([*FEATURES, LABEL]) & has_valid_class()


def with_split(plots: DataFrame) -> DataFrame:
    """Add a deterministic ``split`` column derived only from ``plot_id``."""
    return plots.withColumn("split", split_side(F.col("plot_id")))


def train_test_split(plots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plots into train and test sets (roughly 90/10) using :func:`with_split`."""
    split_df = with_split(plots)
    return split_df.filter(F.col("split") == TRAIN), split_df.filter(
        F.col("split") == TEST
    )


def find_violations(plots: DataFrame) -> DataFrame:
    """Return one ``(plot_id, rule)`` row per validation rule violation."""

    def violates_one_hot(columns: tuple[str, ...]) -> Column:
        return F.expr(" + ".join(f"int({name} <=> 1)" for name in columns)) != 1

    indicators = (*WILDERNESS_AREAS, *SOIL_TYPES)
    rules = {
        "missing_feature": ~all_not_null(FEATURES),
        "missing_class": F.col(LABEL).isNull(),
        "bad_class": ~has_valid_class(),
        "bad_indicator": (F.least(*indicators) < 0) | (F.greatest(*indicators) > 1),
        "wilderness_not_one": violates_one_hot(WILDERNESS_AREAS),
        "soil_not_one": violates_one_hot(SOIL_TYPES),
    }
    flags_df = plots.select(
        "plot_id", *[is_violated.alias(rule) for rule, is_violated in rules.items()]
    )
    return (
        flags_df.unpivot("plot_id", list(rules), "rule", "broken")
        .filter("broken")
        .drop("broken")
    )


def build_feature_vectors(plots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return complete plots as ``(plot_id, features, label)`` and, separately, plots with missing features."""
    is_complete = all_not_null(FEATURES)
    label = F.col(LABEL).cast("double")
    vectors = plots.filter(is_complete).select(
        "plot_id", to_double_array(FEATURES).alias("features"), label.alias("label")
    )
    return vectors, plots.filter(~is_complete)


def profile_classes(plots: DataFrame) -> DataFrame:
    """Compute per-class summary statistics for each numeric feature, including null and invalid classes."""
    return summarize(plots, NUMERIC_FEATURES, by=[LABEL]).selectExpr(
        LABEL,
        "field",
        "count AS value_count",
        "mean",
        "stddev",
        "int(min) AS min_value",
        "int(max) AS max_value",
    )


def compute_baseline_confusion_counts(plots: DataFrame) -> DataFrame:
    """Compute confusion matrix counts for a baseline that predicts the majority class of each elevation band.

    Predictions are made on counts aggregated by band and class, so the plots are scanned once and never joined.
    """
    band = F.floor(F.col("elevation") / ELEVATION_BAND_METRES).alias("band")
    majority_class = F.first(LABEL).over(
        Window.partitionBy("band").orderBy(F.desc("count"), LABEL)
    )
    counts = plots.filter(is_usable()).groupBy(band, LABEL).count()
    return confusion_counts(
        counts.withColumn("prediction", majority_class), LABEL, weight="count"
    )
