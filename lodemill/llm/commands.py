"""Command entry points that run each operator on Parquet tables and write its full output to a new directory."""

from pyspark.sql import DataFrame, SparkSession

from lodemill.llm import (
    chat,
    decontamination,
    piece_coding,
    quality,
    queries,
    simhash,
    toxicity,
)
from lodemill.llm.descent import NNDescentConfig
from lodemill.llm.documents import prepare_documents
from lodemill.llm.embeddings import find_embedding_duplicates
from lodemill.llm.lines import LineIndex, hash_lines
from lodemill.llm.pieces import PieceModel
from lodemill.llm.repeats import remove_repeats
from lodemill.llm.token_store import DocumentEncoder, TokenStore
from lodemill.plans.storage import materialize
from lodemill.sources.tables import write_table


def fit_toxicity(
    spark: SparkSession, documents: str, confirmed: str, prior: float, output: str
) -> DataFrame:
    """Train and save a toxicity model from confirmed toxic document IDs and the toxic class prior."""
    model = toxicity.fit_toxicity(
        _read(spark, documents), spark.read.parquet(confirmed), prior
    )
    return write_table(model.to_table(spark), output)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Score every document with a saved toxicity model."""
    score = toxicity.ToxicityModel.from_table(spark.read.parquet(model)).score("text")
    return write_table(
        _read(spark, documents).select("doc_id", score.alias("score")), output
    )


def resample(
    spark: SparkSession, documents: str, target: str, count: int, output: str
) -> DataFrame:
    """Use importance resampling to select documents similar to those whose IDs are in the target table."""
    corpus_df = _read(spark, documents)
    model = quality.fit_importance(corpus_df, spark.read.parquet(target))
    return write_table(quality.resample(corpus_df, model, count), output)


def strip_lines(
    spark: SparkSession,
    documents: str,
    index: str,
    output: str,
    min_documents: int = queries.BOILERPLATE_MIN_DOCUMENTS,
) -> DataFrame:
    """Add a document batch to a line index, once per input path, and write it with all known boilerplate removed."""
    batch_df = _read(spark, documents)
    hashes_df = materialize(hash_lines(batch_df))
    cleaned_df = (
        LineIndex.open(spark, index, min_documents)
        .add_hashes(hashes_df, documents)
        .clean(batch_df, hashes_df)
    )
    return write_table(
        cleaned_df.select("row.doc_id", "text", "n_lines", "n_dropped"), output
    )


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = queries.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one per group of near-duplicates."""
    return write_table(
        simhash.drop_near_copies(
            _read(spark, documents), queries.SHINGLE_WORDS, max_distance
        ),
        output,
    )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    output: str,
    threshold: float = queries.DUPLICATE_COSINE_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag one to keep per connected component."""
    return write_table(
        find_embedding_duplicates(
            _read(spark, embeddings), NNDescentConfig(threshold)
        ).groups,
        output,
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    depth: int = queries.MIN_REPEAT_BYTES,
) -> DataFrame:
    """Remove every substring of ``depth`` bytes that occurs more than once."""
    return write_table(remove_repeats(_read(spark, documents), depth), output)


def find_leaks(
    spark: SparkSession, documents: str, benchmark: str, output: str, answer: str = ""
) -> DataFrame:
    """List the benchmark items found in each document. ``answer`` optionally names the benchmark's answer column."""
    leaks_df = decontamination.find_leaks(
        _read(spark, documents), spark.read.parquet(benchmark), answer
    )
    return write_table(leaks_df, output)


def encode(spark: SparkSession, documents: str, model: str, output: str) -> DataFrame:
    """Encode every document with a SentencePiece model file."""
    return write_table(
        piece_coding.encode(_read(spark, documents), PieceModel.from_file(model)),
        output,
    )


def store_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> DataFrame:
    """Encode every document with a tokenizer JSON file and write the tokens to a compressed token store."""
    return TokenStore.write(
        spark.read.parquet(documents),
        DocumentEncoder.from_file(tokenizer, end_id),
        output,
    ).index()


def format_chats(
    spark: SparkSession,
    conversations: str,
    model: str,
    output: str,
    tokens: int = chat.WindowBudget.tokens,
) -> DataFrame:
    """Split conversations into training windows of at most ``tokens`` tokens, using a SentencePiece model file."""
    turns_df = spark.read.parquet(conversations)
    return write_table(
        chat.format_conversations(
            turns_df, PieceModel.from_file(model), chat.WindowBudget(tokens)
        ),
        output,
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return prepare_documents(spark.read.parquet(path))
