"""File format, match scoring and entity resolution for compared record pairs."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.functions.numeric import finite_or_zero
from lodemill.functions.parsing import unquote_fields
from lodemill.functions.sampling import TEST, split_side
from lodemill.operators import profiling, thresholds
from lodemill.operators.graphs import connected_components
from lodemill.operators.merging import UpsertTable, get_latest_per_key, replace_rows
from lodemill.operators.trees import ClassificationTask
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.layout import with_column_once
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize
from lodemill.sources.lines import drop_header_lines
from lodemill.sources.records import GOOD, Field, LineFormat, bad_lines, id_field
from lodemill.sources.versions import Versions

# Pair columns: two record IDs, name similarities from 0 to 1, and 0/1 agreement flags for the other fields.
ID_FIELDS = ("id_1", "id_2")
SIMILARITY_FIELDS = ("cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2")
AGREEMENT_FIELDS = ("cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz")
COMPARISON_FIELDS = (*SIMILARITY_FIELDS, *AGREEMENT_FIELDS)
NUMERIC_FIELDS = (*ID_FIELDS, *COMPARISON_FIELDS)

# Fields in the match score, in summation order: last name, postcode, and date of birth.
SCORED_FIELDS = ("cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm")
LINK_THRESHOLD = 4.0
REPORTED_THRESHOLDS = (LINK_THRESHOLD, 2.0)

HEADER_MARKER = "id_1"
PAIR_FORMAT = LineFormat(
    fields=(
        *map(id_field, ID_FIELDS),
        *(Field(name, "double") for name in SIMILARITY_FIELDS),
        *(Field(name, "int") for name in AGREEMENT_FIELDS),
        Field("is_match", "boolean", required=True),
    ),
    separator=",",
    nulls=("?", ""),
    tidy=unquote_fields,
    skip=lambda line: line.contains(HEADER_MARKER),
)


def match_score() -> Column:
    """Return the sum of the scored fields. A missing or non-finite comparison counts as disagreement (0)."""
    return reduce(operator.add, map(finite_or_zero, SCORED_FIELDS))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each field's type from all data lines with the expected number of fields."""
    return profiling.infer_types(_split_data_lines(lines), PAIR_FORMAT.names)


def infer_stored_schema(validated_lines: DataFrame) -> DataFrame:
    """Infer types like :func:`infer_schema`, from lines stored with the raw text of :data:`SIMILARITY_FIELDS`.

    Only malformed lines are split again. In valid lines, the other fields are known to have their narrowest type.
    """
    cell_exprs = (
        f"if({name} IS NULL, NULL, {name}_text)" if name in SIMILARITY_FIELDS else name
        for name in PAIR_FORMAT.names
    )
    cells = F.expr(
        f"array({', '.join(f'string({cell})' for cell in cell_exprs)}) AS cells"
    )
    valid_rows = validated_lines.filter(F.col("verdict") == GOOD).select(cells)
    return profiling.infer_types(
        valid_rows.union(_split_data_lines(bad_lines(validated_lines))),
        PAIR_FORMAT.names,
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    rows = with_column_once(
        drop_header_lines(lines, HEADER_MARKER),
        "cells",
        PAIR_FORMAT.cells(F.col("line")),
    )
    return rows.filter(F.size("cells") == len(PAIR_FORMAT.fields)).select("cells")


def count_matches(pairs: DataFrame) -> DataFrame:
    """Count pairs by ``is_match``, with the overall ``total`` and each value's rank by descending count (``place``)."""
    counts = profiling.top_values(pairs, "is_match", count=2, name="pairs")
    return counts.selectExpr(
        "is_match", "pairs", "sum(pairs) OVER () AS total", "place"
    )


def compute_field_separation(pairs: DataFrame) -> DataFrame:
    """Compute each comparison field's mean for matches and non-matches. A large ``gap`` makes it useful for scoring."""
    # Add an unlabeled all-null row, which counts toward neither class, so empty input still reports every field.
    padded = pairs.unionByName(
        pairs.sparkSession.sql("SELECT boolean(NULL) AS is_match"),
        allowMissingColumns=True,
    )
    return (
        profiling.summarize(padded, COMPARISON_FIELDS, by=["is_match"])
        .groupBy("field")
        .agg(
            F.expr("sum(if(is_match, count, 0)) AS match_values"),
            F.expr("sum(if(NOT is_match, count, 0)) AS non_match_values"),
            F.expr("max(mean) FILTER (WHERE is_match) AS match_mean"),
            F.expr("max(mean) FILTER (WHERE NOT is_match) AS non_match_mean"),
        )
        .withColumn("gap", F.col("match_mean") - F.col("non_match_mean"))
    )


def count_by_threshold(
    pairs: DataFrame, score_thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion matrix counts at each score threshold."""
    return thresholds.compute_confusion_counts(
        pairs.withColumn("score", match_score()), "score", "is_match", score_thresholds
    )


def build_threshold_crosstab(
    pairs: DataFrame, score_thresholds: Sequence[float] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Count matches and non-matches above and below each threshold. Supports batch and streaming input."""
    return thresholds.build_crosstab(count_by_threshold(pairs, score_thresholds))


def links(pairs: DataFrame, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Return ``(low_id, high_id)`` for pairs scoring at least ``threshold``. Drops self-pairs but keeps duplicates."""
    accepted = pairs.filter(
        (match_score() >= threshold) & (F.col("id_1") != F.col("id_2"))
    )
    return accepted.select(
        F.least(*ID_FIELDS).alias("low_id"), F.greatest(*ID_FIELDS).alias("high_id")
    )


def resolve_entities(pairs: DataFrame, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Label each record with the minimum ID and the size of its connected component in the link graph."""
    components = connected_components(
        links(pairs, threshold), "low_id", "high_id"
    ).toDF("record_id", "entity_id")
    entity_sizes = Lookup.build(
        components.groupBy("entity_id").agg((F.count("*") + 1).alias("entity_size")),
        "entity_id",
    )
    records = pairs.select(F.explode(F.array(*ID_FIELDS)).alias("record_id")).distinct()
    members = records.join(components, "record_id", "left").withColumn(
        "entity_id", F.coalesce("entity_id", "record_id")
    )
    return entity_sizes.join(members, "left").selectExpr(
        "record_id", "entity_id", "coalesce(entity_size, 1) AS entity_size"
    )


def evaluate_entities(pairs: DataFrame, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Evaluate :func:`resolve_entities` against ground-truth persons, the connected components of labeled matches.

    Record pairs within an entity count as ``correct_pairs`` or ``wrong_pairs``. ``missed_pairs`` counts same-person
    pairs with only one record in the entity. All counts are derived from overlap sizes, without enumerating pairs.
    """
    entities, true_components = run_concurrently(
        pairs.sparkSession,
        lambda: resolve_entities(pairs, threshold),
        lambda: connected_components(pairs.filter("is_match"), *ID_FIELDS).toDF(
            "record_id", "person"
        ),
    )
    records = entities.join(true_components, "record_id", "left").withColumn(
        "person", F.coalesce("person", "record_id")
    )
    overlaps = materialize(
        records.groupBy("entity_id", "entity_size", "person").agg(
            F.count("*").alias("shared")
        )
    )
    person_sizes = Lookup.build(
        true_components.groupBy("person").agg((F.count("*") + 1).alias("person_size")),
        "person",
    )
    return (
        person_sizes.join(overlaps, "left")
        .groupBy("entity_id", "entity_size")
        .agg(
            F.expr("count(*) AS persons"),
            F.expr("sum(shared * (shared - 1)) div 2 AS correct_pairs"),
            F.expr("sum(shared * (entity_size - shared)) div 2 AS wrong_pairs"),
            F.expr("sum(shared * (coalesce(person_size, 1) - shared)) AS missed_pairs"),
        )
    )


def predict_holdout(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train a decision tree on ``is_match`` and return its predictions for a 10% holdout set.

    Pairs are split by their larger ID, so duplicate or reversed holdout pairs cannot leak into the training set.
    """
    is_holdout = split_side(F.greatest(*ID_FIELDS)) == TEST
    imputed = pairs.withColumns(
        {name: finite_or_zero(name) for name in COMPARISON_FIELDS}
    )
    classifier = ClassificationTask(COMPARISON_FIELDS, "is_match", classes=2).fit(
        imputed.filter(~is_holdout), seed=seed
    )
    return classifier.predict(imputed.filter(is_holdout)).selectExpr(
        *ID_FIELDS,
        "is_match",
        "probability[1] AS match_probability",
        "probability[1] > 0.5 AS predicted",
    )


def pair_table(version_store: Versions) -> UpsertTable:
    """Return the upsert table of pairs, where the latest comparison of a pair replaces all earlier ones."""

    def get_latest_comparisons(updates: DataFrame) -> DataFrame:
        return get_latest_per_key(updates, ID_FIELDS, "line_id").select(
            PAIR_FORMAT.names
        )

    return UpsertTable(
        version_store, PAIR_FORMAT, ID_FIELDS, get_latest_comparisons, replace_rows
    )
