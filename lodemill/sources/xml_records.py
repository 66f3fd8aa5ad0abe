"""Split XML files of any size into one row per record.

A record spans from ``<tag>`` to the next ``</tag>`` with no other ``<tag>`` in between, so a truncated record is
dropped without affecting adjacent records. Rows are ``(file_name, record_id, part, xml)``, where
``(record_id, part)`` is unique within a file and increases in file order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodemill.functions import xml
from lodemill.plans.lookup import Lookup
from lodemill.plans.numbering import number_runs
from lodemill.plans.storage import materialize
from lodemill.sources.lines import SPLIT_KEYS, scan_text

RECORD_KEYS = ("file_name", "record_id", "part")
_FRAGMENTS_PER_BUCKET = 1 << 16


def read_xml_records(spark: SparkSession, path: str | list[str], tag: str) -> DataFrame:
    """Read records from XML files. ``file_name`` is the full path, since names may repeat across directories.

    Using the start tag as the line separator lets Spark split one file across many tasks. The built-in XML source
    would read each file in a single task.
    """
    fragments = number_runs(
        scan_text(spark, path, f"<{tag}>"),
        SPLIT_KEYS,
        "record_id",
        restart_by=["file_path"],
    )
    follows_start_tag = F.col("record_id") > 1
    return fragments.filter(
        follows_start_tag & F.col("line").contains(f"</{tag}>")
    ).select(
        F.col("file_path").alias("file_name"),
        "record_id",
        F.lit(0).alias("part"),
        xml.extract_complete_record(F.col("line"), tag).alias("xml"),
    )


def split_xml_fragments(fragments: DataFrame, tag: str) -> DataFrame:
    """Extract records from XML fragments landed as rows of ``(record_id, file_name, xml)``.

    A file consists of its non-null fragments joined by newlines in ``record_id`` order. Records within a single
    fragment are extracted in place; only the text of records spanning multiple fragments is shuffled.
    """
    fragments = fragments.filter(F.col("xml").isNotNull())
    complete_records = fragments.select(
        "file_name",
        "record_id",
        F.posexplode(xml.records(F.col("xml"), tag)).alias("part", "xml"),
    )
    partial_records = materialize(_extract_partial_records(fragments, tag))
    if partial_records.filter(F.col("closing").isNotNull()).isEmpty():
        return complete_records
    return complete_records.unionByName(_assemble_spanning_records(partial_records))


def _extract_partial_records(fragments: DataFrame, tag: str) -> DataFrame:
    """Extract the text in each fragment that may close, continue or open a record spanning multiple fragments."""
    start_tag = f"<{tag}>"
    end_tag = f"</{tag}>"
    text = F.col("xml")
    before_first_start = F.substring_index(text, start_tag, 1)
    after_last_start = F.substring_index(text, start_tag, -1)
    closes_record = before_first_start.contains(end_tag)
    opens_record = text.contains(start_tag) & ~after_last_start.contains(end_tag)
    return fragments.select(
        "file_name",
        "record_id",
        F.when(
            closes_record, F.concat(F.substring_index(text, end_tag, 1), F.lit(end_tag))
        ).alias("closing"),
        F.when(~text.contains(start_tag) & ~text.contains(end_tag), text).alias(
            "middle"
        ),
        F.when(opens_record, F.concat(F.lit(start_tag), after_last_start)).alias(
            "opening"
        ),
    )


def _with_previous_tagged_fragment(partial_records: DataFrame) -> DataFrame:
    """Add ``anchor``, the ID of the nearest preceding fragment in the file that contains a start or end tag.

    A window over an entire file would run in a single task. Instead, the window is partitioned by ID bucket, and a
    table with one row per bucket forward-fills the anchor across buckets.
    """
    tagged_id = F.when(F.col("middle").isNull(), F.col("record_id"))
    bucketed_df = partial_records.withColumn(
        "stretch", F.expr(f"record_id div {_FRAGMENTS_PER_BUCKET}")
    )
    preceding_buckets = (
        Window.partitionBy("file_name")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_anchors = (
        bucketed_df.groupBy("file_name", "stretch")
        .agg(F.max(tagged_id).alias("carried"))
        .withColumn("carried", F.max("carried").over(preceding_buckets))
    )
    preceding_rows = (
        Window.partitionBy("file_name", "stretch")
        .orderBy("record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor = F.coalesce(F.max(tagged_id).over(preceding_rows), F.col("carried"))
    return bucketed_df.join(bucket_anchors, ["file_name", "stretch"]).select(
        *partial_records.columns, anchor.alias("anchor")
    )


def _assemble_spanning_records(partial_records: DataFrame) -> DataFrame:
    """Reassemble records that span fragments. Text with no matching start or end tag is dropped before aggregation."""
    anchored_df = materialize(_with_previous_tagged_fragment(partial_records))
    openings = anchored_df.filter(F.col("opening").isNotNull()).select(
        "file_name",
        F.col("record_id").alias("anchor"),
        "record_id",
        F.col("opening").alias("text"),
    )
    continuations = anchored_df.select(
        "file_name",
        "anchor",
        "record_id",
        F.coalesce("closing", "middle").alias("text"),
    )
    closed_anchors = (
        anchored_df.filter(F.col("closing").isNotNull())
        .select("anchor")
        .join(openings, "anchor", "left_semi")
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("record_id", "text")))["text"]
    return (
        Lookup.build(closed_anchors, "anchor")
        .join(openings.unionByName(continuations), "left_semi")
        .groupBy("file_name", "anchor")
        .agg(
            F.max("record_id").alias("record_id"),
            F.array_join(sorted_texts, "\n").alias("xml"),
        )
        .select("file_name", "record_id", F.lit(-1).alias("part"), "xml")
    )
