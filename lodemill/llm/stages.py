"""Pipeline stages that turn a raw corpus into training token ids. Each takes ``(spark, documents, data_dir)``.

Every stage except the last preserves the input schema, including any extra columns. Null text is treated as empty,
repeated rows count as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.llm import piece_coding, queries
from lodemill.llm.decontamination import drop_contaminated
from lodemill.llm.documents import prepare_documents
from lodemill.llm.lines import drop_frequent_lines
from lodemill.llm.simhash import drop_near_copies
from lodemill.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, using a model trained on the ``labels`` table."""
    documents = prepare_documents(documents)
    return documents.filter(
        queries.toxicity(documents, read_table(spark, data_dir, "labels"))
        < queries.TOXICITY_THRESHOLD
    )


def strip_boilerplate(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove frequent lines from each text and update ``n_chars`` for modified rows. No documents are dropped."""
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = []
    for name, data_type in documents.dtypes:
        column = F.col("row")[name]
        if name in updates:
            column = F.when(
                F.col("n_dropped") > 0, updates[name].cast(data_type)
            ).otherwise(column)
        columns.append(column.alias(name))
    return drop_frequent_lines(
        prepare_documents(documents), queries.BOILERPLATE_MIN_DOCUMENTS
    ).select(columns)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group. Empty texts form one group."""
    return drop_near_copies(
        prepare_documents(documents),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def drop_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        prepare_documents(documents), read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, round_trip)`` for each document: its SentencePiece ids and a round-trip check."""
    return piece_coding.encode(prepare_documents(documents), queries.piece_model())
