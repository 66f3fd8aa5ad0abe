"""Nearest-neighbour search, returning each vector's top matches as ``(query, candidate, score, place)``.

The dense searches partition the candidates into blocks of bounded size. Each query searches its most promising
block first. Blocks whose bound cannot beat the resulting score are pruned, and the query is sent only to the
rest. Candidates are never dropped by a cap, and each task emits only a few rows per query and block. The sparse
search is approximate, because bounds prune very little for sparse vectors.
"""

from lodemill.operators.neighbours.cosine import best_by_cosine

__all__ = ["best_by_cosine"]
