"""Vocabulary and TF-IDF matrix construction for a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.functions.vectors import l2_normalize
from lodemill.operators.batches import chunk_slices, to_list_array
from lodemill.plans.lookup import Lookup
from lodemill.plans.numbering import top_rows
from lodemill.plans.storage import materialize

VOCABULARY_SIZE = 20_000

_ROW_TYPE = "array<struct<term_id: int, term: string, tf: bigint, weight: double>>"


def idf(num_docs: int, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency, which is 0 for a term that appears in every document."""
    return F.log((num_docs + 1) / (doc_freq + 1))


def count_terms(bags: DataFrame) -> DataFrame:
    """Count the total ``occurrences`` and document frequency (``df``) of each ``term``."""
    return (
        bags.select(F.inline("bag"))
        .groupBy("term")
        .agg(F.sum("tf").alias("occurrences"), F.count("*").alias("df"))
    )


def build_vocabulary(bags: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return :func:`count_terms` for the ``size`` most frequent terms, with a 0-based ``term_id``.

    Ties are broken by code point order.
    """
    ranked = top_rows(count_terms(bags), [F.desc("occurrences"), "term"], size)
    return ranked.select(
        (F.col("place") - 1).alias("term_id"), "term", "occurrences", "df"
    )


@dataclass(frozen=True)
class Corpus:
    """Materialized bag-of-words documents and their vocabulary of ``(term_id, term, occurrences, df, idf)``.

    The text is processed once; everything here is derived from the bags. A weight is a term's count in the
    document times its ``idf``, without normalization.
    """

    bags: DataFrame
    vocabulary: Lookup

    @classmethod
    def build(cls, bags: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> Corpus:
        bags = materialize(bags)
        vocabulary = build_vocabulary(bags, vocabulary_size).withColumn(
            "idf", idf(bags.count(), F.col("df"))
        )
        return cls(bags, Lookup.build(vocabulary, "term"))

    @property
    def identity(self) -> list[str]:
        """The key columns that identify a document."""
        return [name for name in self.bags.columns if name != "bag"]

    def terms(self) -> list[str]:
        """Return the vocabulary terms in ``term_id`` order."""
        return (
            self.vocabulary.table.select("term_id", "term")
            .toArrow()
            .sort_by("term_id")["term"]
            .to_pylist()
        )

    def entries(self) -> DataFrame:
        """Return ``term_id``, ``term``, ``tf`` and ``weight`` per document and vocabulary term, in long format."""
        entries = self.vocabulary.join(
            self.bags.select(*self.identity, F.inline("bag"))
        )
        return entries.select(
            *self.identity,
            "term_id",
            "term",
            "tf",
            (F.col("tf") * F.col("idf")).alias("weight"),
        )

    def vectors(self) -> DataFrame:
        """Return each document's ascending ``term_ids`` with their ``counts`` and ``weights``, possibly empty."""
        rows = self._rows(heaviest_first=False)
        return rows.selectExpr(
            *self.identity,
            "row.term_id AS term_ids",
            "row.tf AS counts",
            "row.weight AS weights",
        )

    def unit_vectors(self) -> DataFrame:
        """Return the non-zero document vectors, L2-normalized, as sparse ``features`` of ``(indices, values)``."""
        nonzero_vectors = self.vectors().filter(F.array_max("weights") > 0)
        features = F.struct(
            F.col("term_ids").alias("indices"), l2_normalize("weights").alias("values")
        )
        return nonzero_vectors.select(*self.identity, features.alias("features"))

    def count_vectors(self) -> DataFrame:
        """Return the rows of :meth:`unit_vectors` as raw counts, before :meth:`idfs` weighting and normalization."""
        index_type = "smallint" if self.vocabulary.table.count() <= 2**15 else "int"
        features = f"struct(cast(term_ids AS array<{index_type}>) AS indices, cast(counts AS array<int>) AS `values`)"
        return (
            self.vectors()
            .filter(F.array_max("weights") > 0)
            .selectExpr(*self.identity, f"{features} AS features")
        )

    def idfs(self) -> np.ndarray:
        """Return each term's ``idf`` in ``term_id`` order."""
        return (
            self.vocabulary.table.select("term_id", "idf")
            .toArrow()
            .sort_by("term_id")["idf"]
            .to_numpy()
        )

    def top_terms(self, n: int) -> DataFrame:
        """Return each document's top ``n`` terms by weight, ranked in ``place``. Ties go to the lower ``term_id``."""
        top_entries = F.posexplode(F.slice("row", 1, n)).alias("place", "entry")
        ranked = self._rows(heaviest_first=True).select(*self.identity, top_entries)
        return ranked.select(
            *self.identity, "entry.*", (F.col("place") + 1).alias("place")
        )

    def _rows(self, heaviest_first: bool) -> DataFrame:
        """Build each document's sorted ``row`` of entries. The vocabulary size is bounded, so no shuffle is needed."""
        vocabulary = (
            self.vocabulary.table.select("term_id", "term", "idf")
            .toArrow()
            .sort_by("term_id")
        )
        keys = self.identity

        def vectorize(bags: pa.Array) -> pa.Array:
            term_ids = pc.index_in(
                bags.flatten().field("term"), vocabulary["term"].combine_chunks()
            )
            known = term_ids.is_valid()
            term_ids = term_ids.drop_null().to_numpy()
            doc_idx, (terms, counts) = (
                bags.value_parent_indices().filter(known),
                bags.flatten().filter(known).flatten(),
            )
            weights = counts.to_numpy() * vocabulary["idf"].to_numpy()[term_ids]
            entries = pa.record_batch(
                {"term_id": term_ids, "term": terms, "tf": counts, "weight": weights}
            )
            order = np.lexsort((term_ids, -weights * heaviest_first, doc_idx))
            return to_list_array(
                entries.take(order).to_struct_array(),
                np.bincount(doc_idx, minlength=len(bags)),
            )

        def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in chunk_slices(batch["bag"])
            ):
                yield chunk.select(keys).append_column("row", vectorize(chunk["bag"]))

        return self.bags.mapInArrow(
            to_rows,
            self.bags.select(*keys, F.lit(None).cast(_ROW_TYPE).alias("row")).schema,
        )
