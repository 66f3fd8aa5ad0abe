"""Shared helpers for operators that process document tables.

A document table has ``doc_id`` and ``text`` columns, plus any number of arbitrarily named ones. Null text is treated as
empty. IDs may be null or non-unique: each row is a separate document, so a repeated row counts as a duplicate.
"""

import os

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.plans.layout import ensure_parallelism
from lodemill.plans.lookup import Lookup
from lodemill.sources.tables import read_table

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_HASH_SEED = 42


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` and apply :func:`prepare_documents`."""
    return prepare_documents(read_table(spark, data_dir, "documents"))


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Parallelize the scan across all cores and cap the session's Arrow batches at 8 MiB unless already configured.

    Spark's default batch size suits short rows. Each document batch has several copies in off-heap memory.
    """
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return ensure_parallelism(documents)


def tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty(text_col: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text_col, F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return documents.select("doc_id", text_or_empty().alias("text"))


def document_key() -> Column:
    """Build the ``document`` column, a non-null join key shared only by rows with the same ID and text."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("document")


def text_hash(text: str) -> int:
    """Compute the same text hash as :func:`document_key` in Python, for use inside a task."""
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode(), _SPARK_HASH_SEED), signed=True
    )


def pack_rows(documents: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting input columns in the ``row`` struct to avoid operator column collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def bounded_sample(
    df: DataFrame, total_rows: int, sample_size: int, *keys: Column | str
) -> pa.Table:
    """Collect up to ``sample_size`` rows by hashing ``keys``. Tasks pre-filter to about twice that many in total."""
    key_hash = F.xxhash64(*keys)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(total_rows, 1))) < 2 * sample_size)
        .orderBy(key_hash)
        .limit(sample_size)
        .toArrow()
    )


def flag_documents(documents: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, marked)`` for every document, with ``marked`` true if its ID is in ``flagged_ids``."""
    flag_lookup = Lookup.build(
        flagged_ids.select("doc_id", F.lit(True).alias("marked")).distinct(), "doc_id"
    )
    return flag_lookup.join(select_texts(documents), "left", salted=False).fillna(
        False, ["marked"]
    )
