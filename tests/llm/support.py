"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.plans.local import create_local_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document marked words hashes hash lines line dropped n_lines n_dropped batch fingerprint first content bytes "
    "start spans score ids tie number log_weight draw vector length space node entry conversation segment _salt"
).split()


def random_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    words = [_word(int(20_000 ** rng.random())) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def edge_case_documents() -> list[Document]:
    """Return null, empty and very long texts, duplicate rows and duplicate IDs, using IDs no other test text has."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n \x0b\x0c"),
        (9004, "one"),
        (9005, "Two WORDS\n"),
        (
            9006,
            "İstanbul ÄRGER ΟΔΟΣ e\u0301 漢字かな 🙂🙂 nul\x00byte no\u00a0break <s> <|endoftext|>",
        ),
        (9007, random_text(9007, 30_000)),
        (9008, "a" * 70_000),
        (9009, random_text(9009, 120)),
        (9009, random_text(9009, 120)),
        (9010, random_text(1, 5)),
        (9010, random_text(2, 7)),
        (None, random_text(9011, 30)),
        (None, None),
        (-(2**63), "smallest id"),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit(f"own {name}").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
        ],
    )


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, computed by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _word(rank: int) -> str:
    syllables = "ka lo mi ne su ta vo re di fu".split()
    return "".join(syllables[int(digit)] for digit in str(rank))
