"""Latent semantic search over XML dump files, which also matches pages that do not contain the query term."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.functions.vectors import norm, l2_normalize
from lodemill.operators.batches import chunk_slices, to_list_array, to_matrix, to_points
from lodemill.operators.neighbours import best_for_few_queries
from lodemill.operators.tfidf import VOCABULARY_SIZE, Corpus
from lodemill.operators.topics import compute_latent_concepts
from lodemill.plans.layout import ensure_parallelism, repartition_by_keys
from lodemill.plans.lookup import Lookup
from lodemill.plans.numbering import ID_BUCKET, assign_bucketed_ids
from lodemill.sources.tables import Tables, is_table, write_table, write_tables
from lodemill.sources.xml_records import RECORD_KEYS
from lodemill.wiki import pages
from lodemill.wiki.job import load_term_extractor

NUM_CONCEPTS = 10
NUM_MATCHES = 10

_TERMS_PER_CONCEPT = 10
_MIN_PROJECTION_NORM = 1e-9


@dataclass(frozen=True)
class SearchIndex:
    """A latent semantic index: ``vocabulary``, ``concepts``, and ``documents`` with term counts and ``position``.

    A document's position is its TF-IDF vector projected onto the concepts. A term's is its weight in each concept.
    """

    vocabulary: DataFrame
    concepts: DataFrame
    documents: DataFrame

    @classmethod
    def write(cls, corpus: Corpus, path: str, num_concepts: int = NUM_CONCEPTS) -> None:
        """Index a corpus and write the result to ``path``. Documents must have a ``record_id`` and a ``title``."""
        concepts = compute_latent_concepts(corpus, num_concepts, _TERMS_PER_CONCEPT)
        weights = to_matrix(
            concepts.toArrow().sort_by("concept")["term_weights"].combine_chunks()
        )

        @F.arrow_udf("array<double>")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            return project_onto_concepts(vectors, weights)

        vector = F.struct(
            F.col("term_ids").alias("indices"), F.col("weights").alias("values")
        )
        documents = (
            corpus.vectors()
            .withColumn("position", project_vectors(vector))
            .drop("weights")
        )
        write_tables(
            {
                "vocabulary": corpus.vocabulary.table,
                "concepts": concepts,
                "documents": documents,
            },
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchIndex:
        return cls(
            *[
                spark.read.parquet(f"{path}/{name}")
                for name in ("vocabulary", "concepts", "documents")
            ]
        )

    def best_pages(
        self, terms: DataFrame | None = None, top_k: int = NUM_MATCHES
    ) -> DataFrame:
        """Return the top pages by concept-space cosine similarity for each vocabulary row in ``terms`` (default: all).

        ``tf`` is the term's frequency in the page. Terms and pages with a near-zero position norm are excluded.
        """
        terms = (self.vocabulary if terms is None else terms).selectExpr(
            "bigint(term_id) AS query", "term"
        )
        entries = self.concepts.select(
            "concept", F.posexplode("term_weights").alias("query", "weight")
        )
        position = F.sort_array(F.collect_list(F.struct("concept", "weight")))[
            "weight"
        ].alias("position")
        term_lookup = Lookup.measure(terms, "query")
        queries = term_lookup.join(entries, "left_semi").groupBy("query").agg(position)
        matches = best_for_few_queries(
            _directions(queries, "query"),
            _directions(ensure_parallelism(self.documents), "record_id"),
            top_k,
        )
        match_lookup = Lookup.build(
            term_lookup.join(matches).withColumnRenamed("candidate", "record_id"),
            "record_id",
        )
        tf = F.expr(
            "coalesce(get(counts, int(array_position(term_ids, int(query))) - 1), 0) AS tf"
        )
        return match_lookup.join(self.documents).select(
            "term", "place", "record_id", "title", "score", tf
        )


def run(
    spark: SparkSession,
    dump: str,
    stop_words: str,
    output: str,
    dictionary: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> Tables:
    """Build a latent semantic index of a wiki dump and find the top ten pages for each term.

    Saves the ``index`` under ``output``, then queries the saved index to write and return ``matches``. Pages from a
    landing table keep their ``record_id``; pages from XML files are assigned a deterministic one.
    """
    if is_table(dump):
        texts = repartition_by_keys(
            pages.extract_page_texts(
                pages.extract_landed_pages(spark.read.parquet(dump))
            ),
            "record_id",
        )
    else:
        texts = assign_bucketed_ids(
            pages.extract_page_texts(pages.read_dump(spark, dump)), RECORD_KEYS, "id"
        )
        texts = texts.selectExpr(ID_BUCKET, "id AS record_id", "title", "text")
    bags = (
        load_term_extractor(spark, stop_words, dictionary)
        .term_bags(texts)
        .select("record_id", "title", "bag")
    )
    SearchIndex.write(Corpus.build(bags, vocabulary_size), f"{output}/index")
    return {
        "matches": write_table(
            SearchIndex.load(spark, f"{output}/index").best_pages(), f"{output}/matches"
        )
    }


def project_onto_concepts(vectors: pa.Array, concepts: np.ndarray) -> pa.Array:
    """Project a batch of sparse vectors onto ``concepts``, in chunks with a bounded number of entries."""
    chunks = [
        to_points(vectors[rows]).times(concepts)
        for rows in chunk_slices(vectors.field("indices"))
    ]
    return to_list_array(
        np.concatenate(chunks).ravel(), np.full(len(vectors), len(concepts))
    )


def _directions(df: DataFrame, key: str) -> DataFrame:
    return df.filter(norm("position") >= _MIN_PROJECTION_NORM).select(
        key, l2_normalize("position")
    )
