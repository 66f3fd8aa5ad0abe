"""Lemmatization and term extraction by joining tokens with a dictionary and a stop word list.

Inputs have a ``text`` column, and their other columns identify the page. Tokens are exploded and regrouped per
page; if the pages are partitioned by a subset of their key columns, no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.functions.text import lower_case, tokens
from lodemill.plans.lookup import Lookup

MIN_TERM_LENGTH = 3
MIN_TERMS_PER_DOCUMENT = 2


def get_page_keys(pages: DataFrame) -> list[str]:
    """Return the key columns that identify a page."""
    return [name for name in pages.columns if name != "text"]


@dataclass(frozen=True)
class Lemmatizer:
    """Looks up each lowercased token in ``listed``, falling back to ``rules`` and then to the original token."""

    listed: Lookup
    rules: Callable[[Column], Column]

    @classmethod
    def build(
        cls,
        dictionary: DataFrame,
        rules: Callable[[Column], Column] = lambda _: F.lit(None),
    ) -> Lemmatizer:
        """Build a lemmatizer from ``(form, lemma)`` rows, keeping each form's first lemma in code point order."""
        entries = dictionary.dropna(subset=["form", "lemma"])
        return cls(
            Lookup.build(
                entries.groupBy("form").agg(F.min("lemma").alias("lemma")), "form"
            ),
            rules,
        )

    def lemma_lists(self, pages: DataFrame) -> DataFrame:
        """Replace ``text`` with an array of ``lemmas``, one per token."""
        return (
            self.lemma_rows(pages)
            .groupBy(*get_page_keys(pages))
            .agg(_collect_by_position("lemma").alias("lemmas"))
        )

    def lemma_rows(self, pages: DataFrame) -> DataFrame:
        """Return one row per token with its lemma, or a row of nulls for a page with no tokens."""
        exploded = pages.select(
            *get_page_keys(pages),
            F.posexplode_outer(tokens("text")).alias("position", "token"),
        )
        joined = self.listed.join(
            exploded.withColumn("form", lower_case("token")), "left"
        )
        return joined.withColumn(
            "lemma", F.coalesce("lemma", self.rules(F.col("form")), "token")
        )


@dataclass(frozen=True)
class TermExtractor:
    """Filters out short lemmas, non-alphabetic lemmas and stop words, then lowercases the rest.

    Because filtering comes first, stop word matching is case-sensitive unless ``fold_stop_words`` is set. Pages
    with fewer than :data:`MIN_TERMS_PER_DOCUMENT` terms are dropped.
    """

    lemmas: Lemmatizer
    stop_words: Lookup
    fold_stop_words: bool = False

    @classmethod
    def build(
        cls,
        lemmatizer: Lemmatizer,
        stop_words: DataFrame,
        fold_stop_words: bool = False,
    ) -> TermExtractor:
        words = (
            stop_words.select(lower_case("word").alias("word"))
            if fold_stop_words
            else stop_words
        )
        return cls(lemmatizer, Lookup.measure(words, "word"), fold_stop_words)

    def term_lists(self, pages: DataFrame) -> DataFrame:
        """Return each document with its ``terms`` in text order."""
        docs = (
            self._term_rows(pages)
            .groupBy(*get_page_keys(pages))
            .agg(_collect_by_position("term").alias("terms"))
        )
        return docs.filter(F.size("terms") >= MIN_TERMS_PER_DOCUMENT)

    def term_bags(self, pages: DataFrame) -> DataFrame:
        """Return each document's ``bag`` of ``(term, tf)``. Cheaper than :meth:`term_lists`, as order is not kept."""
        page_keys = get_page_keys(pages)
        return (
            self._term_rows(pages)
            .groupBy(*page_keys, "term")
            .agg(F.count("*").alias("tf"))
            .groupBy(*page_keys)
            .agg(
                F.collect_list(F.struct("term", "tf")).alias("bag"),
                F.sum("tf").alias("length"),
            )
            .filter(F.col("length") >= MIN_TERMS_PER_DOCUMENT)
            .drop("length")
        )

    def _term_rows(self, pages: DataFrame) -> DataFrame:
        lemma = F.col("lemma")
        words = self.lemmas.lemma_rows(pages).filter(
            lemma.rlike(rf"\A\p{{L}}{{{MIN_TERM_LENGTH},}}+\z")
        )
        words = words.withColumn(
            "word", lower_case(lemma) if self.fold_stop_words else lemma
        )
        return self.stop_words.join(words, "left_anti").withColumn(
            "term", lower_case(lemma)
        )


def _collect_by_position(column: str) -> Column:
    return F.sort_array(
        F.collect_list(F.when(F.col(column).isNotNull(), F.struct("position", column)))
    )[column]
