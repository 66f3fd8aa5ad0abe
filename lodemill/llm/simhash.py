"""SimHash near-duplicate detection: group documents whose fingerprints are within a small Hamming distance."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodemill.llm.arrays import flatten_lists, sizes_to_parent_indices, chunk_slices
from lodemill.llm.documents import pack_rows, document_key, text_or_empty
from lodemill.llm.hamming import hamming_components
from lodemill.plans.lookup import Lookup
from lodemill.plans.storage import materialize

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(document, fingerprint)`` for each row, with the fingerprint as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or the whole text,
    if shorter) is joined with spaces and hashed using XXH64 with seed 42. A fingerprint bit is set if it is set in more
    than half of the hashes. Text that is null or has no words gets a fingerprint of zero.
    """
    normalized = F.translate(
        text_or_empty(),
        string.ascii_uppercase + "\t\n\v\f\r",
        string.ascii_lowercase + " " * 5,
    )
    words = F.array_remove(F.split(normalized, " "), "")

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                *[F.get("words", start + offset) for offset in range(shingle_words)]
            )
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0))),
        hash_shingle,
    )
    return documents.select(
        document_key(), F.explode(F.array(words)).alias("words")
    ).select(
        "document",
        F.arrow_udf(_majority_bits, "bigint")(
            F.when(F.size("words") > 0, hashes)
        ).alias("fingerprint"),
    )


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row, with the fingerprint as 16 hex digits.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. The search is exact. Texts with no words are matched like any other. Null
    ids sort last.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _group_near_duplicates(documents, shingle_words, max_distance).select(
        F.col("document.id").alias("doc_id"),
        hex_fingerprint.alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`simhash_groups`, unchanged and without exact duplicates."""
    grouped = _group_near_duplicates(documents, shingle_words, max_distance).filter(
        "has_copies"
    )
    is_canonical = F.col("document") == F.col("first")
    dedup_flags = materialize(
        grouped.groupBy("document", is_canonical.alias("stays")).agg(
            (F.count("*") > 1).alias("repeats")
        )
    )
    rows = pack_rows(documents)
    duplicate_keys = Lookup.measure(
        dedup_flags.filter("repeats OR NOT stays").select("document"), "document"
    )
    deduplicated = duplicate_keys.join(rows, "left_anti", salted=False)
    repeated_canonical_keys = Lookup.measure(
        dedup_flags.filter("repeats AND stays").select("document"), "document"
    )
    if repeated_canonical_keys.size_bytes:
        deduplicated = deduplicated.unionByName(
            repeated_canonical_keys.join(rows, "left_semi").dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(document, fingerprint, first, has_copies)``, where ``first`` is the group's canonical document."""
    fingerprints = materialize(with_fingerprints(documents, shingle_words))
    sort_key = F.struct(F.col("document.id").isNull().alias("no_id"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("rows")
        )
    )
    roots = Lookup.measure(
        hamming_components(distinct.select("fingerprint"), max_distance), "fingerprint"
    )
    with_roots = roots.join(distinct, "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("rank")["document"].alias("first"), F.sum("rows").alias("rows")
    )
    canonical_docs = (
        Lookup.build(groups.filter("rows > 1").drop("rows"), "root")
        .join(with_roots)
        .select("fingerprint", "first")
    )
    return (
        Lookup.build(canonical_docs, "fingerprint")
        .join(fingerprints, "left")
        .selectExpr(
            "document",
            "fingerprint",
            "coalesce(first, document) AS first",
            "first IS NOT NULL AS has_copies",
        )
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the bitwise strict majority of each list of hashes, using a histogram for each of the eight bytes."""
    fingerprints = np.zeros((len(hash_lists), 8), np.uint8)
    for rows in chunk_slices(flatten_lists(hash_lists)[1] + 256, 1 << 16):
        hashes, lengths = flatten_lists(hash_lists[rows])
        bin_offsets = sizes_to_parent_indices(lengths) * 256
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            bit_counts = (
                np.bincount(bin_offsets + values, minlength=256 * len(lengths)).reshape(
                    -1, 256
                )
                @ _BYTE_TO_BITS
            )
            fingerprints[rows, byte_index] = np.packbits(
                2 * bit_counts > lengths[:, None], axis=1, bitorder="little"
            )[:, 0]
    return pa.array(fingerprints.view(np.int64).ravel())
