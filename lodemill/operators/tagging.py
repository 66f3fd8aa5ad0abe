"""Part-of-speech tagging and context-aware lemmatization with a hidden Markov model defined by two cost tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill.functions.text import lower_case, split_sentences, tokens
from lodemill.operators.batches import to_list_array
from lodemill.operators.terms import get_page_keys
from lodemill.plans.local import collect_bounded


@dataclass(frozen=True)
class Tagger:
    """An HMM tagger with an emission cost and lemma for each form and tag, and transition costs between tags.

    The last row of ``reading_costs`` covers out-of-vocabulary words, which may have any tag. The last row of
    ``transition_costs`` is the sentence start state. The model is only as large as the dictionary, so it is shipped to
    the executors.
    """

    forms: pa.Array
    tags: pa.Array
    reading_costs: np.ndarray
    lemmas: pa.Array
    transition_costs: np.ndarray

    @classmethod
    def build(cls, readings: DataFrame, transitions: DataFrame) -> Tagger:
        """Build a tagger from ``(form, pos, lemma, cost)`` readings and ``(previous_pos, pos, cost)`` transitions.

        A ``previous_pos`` of ``start`` marks the start of a sentence. Rows with nulls are dropped, and forms are
        matched in lower case. Duplicates are resolved by lowest cost, then by first lemma in sort order. A missing
        transition costs more than twice the most expensive listed one.
        """
        min_cost_entry = F.min(F.struct("cost", "lemma"))
        entries = (
            readings.dropna().groupBy(lower_case("form"), "pos").agg(min_cost_entry)
        )
        entries = collect_bounded(entries, "word readings")
        forms, tags = (
            {key: i for i, key in enumerate(sorted({row[column] for row in entries}))}
            for column in (0, 1)
        )
        shape = len(forms) + 1, max(len(tags), 1)
        reading_costs = np.full(shape, np.inf)
        lemmas = np.full(shape, None)
        reading_costs[-1] = 0
        for form, tag, (cost, lemma) in entries:
            reading_costs[forms[form], tags[tag]], lemmas[forms[form], tags[tag]] = (
                cost,
                lemma,
            )

        bigrams = collect_bounded(
            transitions.dropna().groupBy("previous_pos", "pos").min("cost"),
            "tag transitions",
        )
        transition_costs = np.full(
            (shape[1] + 1, shape[1]),
            1.0 + 2 * max((abs(row[2]) for row in bigrams), default=0),
        )
        for previous_tag, tag, cost in bigrams:
            if tag in tags and (previous_tag in tags or previous_tag == "start"):
                transition_costs[tags.get(previous_tag, -1), tags[tag]] = cost
        arrays = [
            pa.array(values, pa.string())
            for values in (list(forms), list(tags) or [None], lemmas.ravel())
        ]
        return cls(arrays[0], arrays[1], reading_costs, arrays[2], transition_costs)

    def tag_sentences(self, pages: DataFrame) -> DataFrame:
        """Tag each page's ``text``, returning ``tokens``, ``lemmas`` and ``tags`` per 0-based ``sentence``.

        The tags minimize the total cost of the sentence. An out-of-vocabulary word is its own lemma and is tagged
        from context alone. The other columns of ``pages`` identify the page. No shuffle is needed.
        """

        @F.arrow_udf("array<struct<lemma: string, tag: string>>")
        def decode_readings(words: pa.Array) -> pa.Array:
            lengths = words.value_lengths().to_numpy()
            form_ids = (
                pc.index_in(words.flatten(), self.forms)
                .fill_null(len(self.forms))
                .to_numpy()
            )
            tag_ids = self._cheapest_tags(self.reading_costs[form_ids], lengths)
            fields = [
                self.lemmas.take(form_ids * len(self.tags) + tag_ids),
                self.tags.take(tag_ids),
            ]
            return to_list_array(
                pa.StructArray.from_arrays(fields, ["lemma", "tag"]), lengths
            )

        token_lists = F.filter(
            F.transform(split_sentences("text"), tokens),
            lambda sentence: F.size(sentence) > 0,
        )
        sentences = pages.select(
            *get_page_keys(pages), F.posexplode(token_lists).alias("sentence", "tokens")
        )
        tagged = sentences.withColumn(
            "readings", decode_readings(F.transform("tokens", lower_case))
        )
        lemmas = F.zip_with(
            "readings.lemma", "tokens", lambda lemma, token: F.coalesce(lemma, token)
        )
        return tagged.select(
            *sentences.columns,
            lemmas.alias("lemmas"),
            F.col("readings.tag").alias("tags"),
        )

    def _cheapest_tags(self, costs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the Viterbi algorithm, vectorized over all sentences in a batch. Ties go to the first tag."""
        ends = np.cumsum(lengths)
        backpointers = np.zeros(costs.shape, np.int32)
        starts = ends - lengths
        costs[starts] += self.transition_costs[-1]
        indices_by_position = [
            starts[lengths > position] + position
            for position in range(1, lengths.max())
        ]
        for indices in indices_by_position:
            path_costs = costs[indices - 1, :, None] + self.transition_costs[:-1]
            backpointers[indices] = path_costs.argmin(axis=1)
            costs[indices] += path_costs.min(axis=1)
        tag_ids = costs.argmin(axis=1)
        for indices in reversed(indices_by_position):
            tag_ids[indices - 1] = backpointers[indices, tag_ids[indices]]
        return tag_ids
