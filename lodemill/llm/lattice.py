"""SentencePiece segmentation as a relational query that runs entirely in the JVM.

A word's substrings, up to the maximum piece length, are joined to the piece table. The matches are the edges of the
word's lattice. One fold over the edges, ordered by end position and then length, selects the best edge for every
position, as in the Viterbi algorithm. A second fold backtracks through the selected edges from the end of the word.

Edge selection depends on the model type. Unigram scores are log probabilities, so the last edge of the minimum-cost
path is selected. BPE scores only define the merge order and cannot be summed, so the selected edge is the last piece
of the prefix after all merges are applied. Both rules produce the same ids as the model's own encoder.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.llm.pieces import PieceModel
from lodemill.plans.local import create_local_df
from lodemill.plans.lookup import Lookup

# The folds copy their accumulator at every step, so their cost is quadratic in the word length.
MAX_WORD_BYTES = 256

# Each edge is packed into one integer so that lattices are primitive arrays. Fields are given as (bit offset, width).
# Unigram edges store a cost in the bits that BPE edges use for the merge rank and the length of the right symbol.
_END, _LENGTH, _ID = (52, 10), (46, 6), (0, 20)
_COST_FIELD = (20, 26)
_RIGHT_LENGTH, _RANK = (40, 6), (20, 20)
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class Lattice:
    """Segments words with a SentencePiece model, processing about ``task_words`` words per task."""

    def __init__(self, spark: SparkSession, model: PieceModel, task_words: int):
        self._model, self._task_words = model, task_words
        self._longest = max(map(len, model.pieces))
        if self._longest >> _LENGTH[1] or len(model.surfaces) >> _ID[1]:
            raise ValueError("the model's pieces are too long or too many")
        weights, unknown_weight = (
            _path_costs(model) if model.is_unigram else (_last_merges(model), 0)
        )
        self._unknown_edge = 1 << _LENGTH[0] | unknown_weight | model.unknown_id
        edges = [
            (text, len(text) << _LENGTH[0] | weight | model.pieces[text][0])
            for text, weight in weights.items()
        ]
        self._pieces = Lookup.build(
            create_local_df(spark, edges, "piece string, edge bigint"), "piece"
        )

    def dealt_out(self, df: DataFrame, n_words: int, *keys: str) -> DataFrame:
        """Repartition ``df``, which contains ``n_words`` words, so that each task's edges fit in memory."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(parallelism, math.ceil(n_words / self._task_words)), *keys
        )

    def segment(self, words: DataFrame) -> DataFrame:
        """Add the token ``ids`` of each ``word`` of 1 to :data:`MAX_WORD_BYTES` bytes. Input rows must be distinct.

        Edges are not shuffled if the input is already partitioned by a subset of its columns.
        """
        substrings = (
            words.sortWithinPartitions(words.columns)
            .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
            .withColumn(
                "length",
                F.explode(F.sequence(F.lit(1), F.least("end", F.lit(self._longest)))),
            )
            .withColumn(
                "piece",
                F.col("word").substr(
                    F.col("end") - F.col("length") + 1, F.col("length")
                ),
            )
        )
        edges = self._pieces.join(substrings, "left").filter(
            "edge IS NOT NULL OR length = 1"
        )
        edge = F.shiftleft(F.col("end").cast("bigint"), _END[0]) + F.coalesce(
            "edge", F.lit(self._unknown_edge)
        )
        lattices = edges.groupBy(words.columns).agg(
            F.sort_array(F.collect_list(edge)).alias("edges")
        )
        selected_edges = (_viterbi_edges if self._model.is_unigram else _bpe_edges)(
            F.col("edges")
        )
        paths = lattices.select(
            *words.columns, _trace_back(selected_edges, F.length("word")).alias("path")
        )
        return paths.select(
            *words.columns, self._ids(F.col("path"), F.col("word")).alias("ids")
        )

    def _ids(self, path: Column, word: Column) -> Column:
        """Return the token ids along a path, using byte fallback for unknown characters if the model supports it."""
        ids = F.transform(path, lambda edge: _extract_bit_field(edge, _ID))
        if self._model.first_byte_id is None:
            return ids

        def apply_byte_fallback(edge: Column) -> Column:
            hex_pairs = F.regexp_extract_all(
                F.hex(word.substr(_extract_bit_field(edge, _END), F.lit(1))),
                F.lit(".."),
                0,
            )
            byte_ids = F.transform(
                hex_pairs,
                lambda pair: F.conv(pair, 16, 10).cast("int")
                + self._model.first_byte_id,
            )
            return F.when(
                _extract_bit_field(edge, _ID) == self._model.unknown_id, byte_ids
            ).otherwise(F.array(_extract_bit_field(edge, _ID)))

        has_unknown = F.exists(
            path, lambda edge: _extract_bit_field(edge, _ID) == self._model.unknown_id
        )
        return F.when(
            has_unknown, F.flatten(F.transform(path, apply_byte_fallback))
        ).otherwise(ids)


def _extract_bit_field(edge: Column, field: tuple[int, int]) -> Column:
    return F.shiftright(edge, field[0]).bitwiseAND((1 << field[1]) - 1).cast("int")


def _start(edge: Column) -> Column:
    return _extract_bit_field(edge, _END) - _extract_bit_field(edge, _LENGTH)


def _empty_edges() -> Column:
    return F.array().cast("array<bigint>")


def _viterbi_edges(edges: Column) -> Column:
    """Return the last edge of the minimum-cost path to each position, breaking ties in favour of the longer edge."""

    def relax(best: Column, edge: Column) -> Column:
        cost = best[_start(edge)]["cost"] + _extract_bit_field(edge, _COST_FIELD)
        end = _extract_bit_field(edge, _END)
        updated = F.array_append(
            F.slice(best, 1, end), F.struct(edge.alias("edge"), cost.alias("cost"))
        )
        return F.when(F.get(best, end)["cost"] < cost, best).otherwise(updated)

    initial = F.array(F.struct(F.lit(0), F.lit(0))).cast(
        "array<struct<edge: bigint, cost: bigint>>"
    )
    return F.aggregate(
        edges, initial, relax, lambda best: F.array_remove(best["edge"], 0)
    )


def _bpe_edges(edges: Column) -> Column:
    """Return the successive trailing pieces of each prefix as BPE merges are applied. The last per position is final.

    A merge applies if its right symbol is the most recent trailing piece, and its left symbol is the trailing piece of
    the preceding prefix when the merge's rank is reached. Merges of equal rank are applied left to right.
    """

    def merge(acc: Column, edge: Column) -> Column:
        right_length = _extract_bit_field(edge, _RIGHT_LENGTH)
        split_pos = _extract_bit_field(edge, _END) - right_length
        left_edges = F.filter(
            acc,
            lambda prev: (_extract_bit_field(prev, _END) == split_pos)
            & (_extract_bit_field(prev, _RANK) <= _extract_bit_field(edge, _RANK)),
        )
        has_right = _extract_bit_field(F.element_at(acc, -1), _LENGTH) == right_length
        has_left = (
            _extract_bit_field(F.element_at(left_edges, -1), _LENGTH)
            == _extract_bit_field(edge, _LENGTH) - right_length
        )
        return F.when(
            (right_length == 0) | (has_right & has_left), F.array_append(acc, edge)
        ).otherwise(acc)

    return F.aggregate(edges, _empty_edges(), merge)


def _trace_back(selected_edges: Column, length: Column) -> Column:
    """Reconstruct the path over ``length`` characters, following the last selected edge ending at each position."""

    def extend(path: Column, edge: Column) -> Column:
        path_start = F.coalesce(_start(F.get(path, 0)), length)
        return F.when(
            _extract_bit_field(edge, _END) == path_start, F.array_prepend(path, edge)
        ).otherwise(path)

    return F.aggregate(F.reverse(selected_edges), _empty_edges(), extend)


def _path_costs(model: PieceModel) -> tuple[dict[str, int], int]:
    """Return the fixed-point cost fields for all pieces and for an unknown character."""
    unknown_cost = _UNKNOWN_PENALTY - min(score for _, score in model.pieces.values())
    scale = 2.0 ** (_COST_FIELD[1] - int(unknown_cost + 1).bit_length())
    costs = {
        text: round(max(-score, 0) * scale) << _COST_FIELD[0]
        for text, (_, score) in model.pieces.items()
    }
    return costs, round(unknown_cost * scale) << _COST_FIELD[0]


def _last_merges(model: PieceModel) -> dict[str, int]:
    """Return the rank and right-length fields of each piece's final merge, found by running BPE on its characters."""
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores, 1)}
    ranks = {text: rank_by_score[score] for text, (_, score) in model.pieces.items()}
    fields = {}
    for text in ranks:
        symbols, rank, right = list(text), 0, ""
        while len(symbols) > 1:
            merges = [
                (ranks[a + b], pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in ranks
            ]
            if not merges or min(merges)[0] < rank:
                raise ValueError(
                    f"the piece {text!r} does not arise from merges in the order of their scores"
                )
            rank, pos = min(merges)
            right = symbols.pop(pos + 1)
            symbols[pos] += right
        fields[text] = len(right) << _RIGHT_LENGTH[0] | rank << _RANK[0]
    return fields
