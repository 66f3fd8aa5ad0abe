"""Queries that run the training-data operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.llm import piece_coding
from lodemill.llm.decontamination import find_leaks
from lodemill.llm.descent import NNDescentConfig
from lodemill.llm.documents import prepare_documents, read_documents, tokenizer_path
from lodemill.llm.embeddings import find_embedding_duplicates
from lodemill.llm.lines import drop_frequent_lines
from lodemill.llm.pieces import PieceModel
from lodemill.llm.quality import fit_importance, resample
from lodemill.llm.repeats import remove_repeats
from lodemill.llm.simhash import simhash_groups
from lodemill.llm.token_store import DocumentEncoder, TokenStore
from lodemill.llm.toxicity import fit_toxicity
from lodemill.plans.storage import get_output_path
from lodemill.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
BOILERPLATE_MIN_DOCUMENTS = 10
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
DUPLICATE_COSINE_THRESHOLD = 0.93
MIN_REPEAT_BYTES = 400
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component in the near-duplicate graph for its label."""
    embeddings = prepare_documents(read_table(spark, data_dir, "embeddings"))
    duplicates = find_embedding_duplicates(
        embeddings, NNDescentConfig(threshold=DUPLICATE_COSINE_THRESHOLD)
    )
    return duplicates.groups.withColumn(
        "audited_recall", F.lit(duplicates.recall).cast("double")
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the text without the boilerplate."""
    cleaned = drop_frequent_lines(
        read_documents(spark, data_dir), BOILERPLATE_MIN_DOCUMENTS
    )
    return cleaned.select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the labels of the 25% ``held_out`` split from training."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether it is sampled, targeting high-quality documents.

    The sampling fraction is the share of labeled documents that are high quality, or 1 if none are labeled.
    """
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_importance(documents, labels.filter("quality = 1"))
    return resample(
        documents,
        model,
        round(
            documents.count()
            * _positive_rate(documents, labels, "quality", default=1.0)
        ),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the evidence for the match."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated substrings and return each document's removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_documents(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return piece_coding.encode(read_documents(spark, data_dir), piece_model())


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    encoder = DocumentEncoder.from_file(
        tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    store = TokenStore.write(
        read_documents(spark, data_dir),
        encoder,
        get_output_path(spark, "token_store_round_trip"),
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model and score ``text``. Toxic labels are the known positives; the rest only inform the prior."""
    prior = _positive_rate(documents, labels, "toxic", default=0.0)
    return fit_toxicity(documents, labels.filter("toxic = 1"), prior).score("text")


def piece_model() -> PieceModel:
    """Load the SentencePiece model used to tokenize the corpus."""
    return PieceModel.from_file(tokenizer_path(PIECE_MODEL_FILE))


def _positive_rate(
    documents: DataFrame, labels: DataFrame, label_col: str, default: float
) -> float:
    """Return the fraction of labeled ``documents`` where ``label_col`` is 1, or ``default`` if none are labeled."""
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    return matched_labels.agg(
        F.coalesce(F.avg((F.col(label_col) == 1).cast("int")), F.lit(default))
    ).first()[0]
