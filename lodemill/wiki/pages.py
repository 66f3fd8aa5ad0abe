"""Parse wiki dump pages from XML into text. Columns other than the one being processed are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.functions import wikitext, xml
from lodemill.plans.layout import ensure_parallelism, with_column_once
from lodemill.sources.tables import is_table
from lodemill.sources.xml_records import read_xml_records, split_xml_fragments

PAGE_TAG = "page"

# Landing table schema: dump files are split into XML fragments that normally contain one page each.
LANDED_SCHEMA = "record_id bigint, file_name string, page_xml string"


def read_dump(spark: SparkSession, path: str, tag: str = PAGE_TAG) -> DataFrame:
    """Read XML dump files or a ``.parquet`` landing table into an ``xml`` column, one row per page."""
    if is_table(path):
        return split_xml_fragments(
            ensure_parallelism(spark.read.parquet(path)).withColumnRenamed(
                "page_xml", "xml"
            ),
            tag,
        )
    return ensure_parallelism(read_xml_records(spark, path, tag))


def extract_landed_pages(landing_df: DataFrame) -> DataFrame:
    """Return ``(record_id, xml)`` for the first page of each fragment in the landing table."""
    first_page = F.get(xml.records(F.col("page_xml"), PAGE_TAG), 0)
    return ensure_parallelism(landing_df.select("record_id", "page_xml")).select(
        "record_id", first_page.alias("xml")
    )


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Replace ``xml`` with ``title`` and ``markup``, dropping blank pages but keeping redirects and talk pages."""
    markup, title = (
        xml.extract_element_text(F.col("xml"), tag) for tag in ("text", "title")
    )
    non_blank = with_column_once(pages, "markup", markup).filter(
        F.col("markup").rlike(r"[^ \t\r\n]")
    )
    return non_blank.select(*pages.drop("xml").columns, title.alias("title"), "markup")


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Replace ``xml`` with ``title`` and plain ``text``."""
    return (
        extract_page_fields(pages)
        .withColumn("text", wikitext.plain_text(F.col("markup")))
        .drop("markup")
    )
