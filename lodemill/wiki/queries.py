"""Text queries over a data directory containing the ``wiki_dump``, ``stop_words`` and ``lemma_forms`` tables.

Tagging needs part-of-speech data, so it reads ``wiki_articles``, ``word_readings`` and ``tag_transitions`` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodemill.functions.rendering import rendered_text
from lodemill.operators import terms, tfidf, topics
from lodemill.operators.tagging import Tagger
from lodemill.plans.layout import repartition_by_keys
from lodemill.plans.local import empty_if_no_training_data
from lodemill.plans.numbering import assign_stable_ids
from lodemill.plans.storage import materialize, get_output_path
from lodemill.sources.tables import read_table, table_path
from lodemill.wiki import job, pages, search

NUM_TOP_TERMS = 10
NUM_RELATED_PAGES = 5
NUM_TOPICS = 10


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_landed_pages(read_table(spark, data_dir, "wiki_dump"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's plain text, repartitioned by ``record_id`` for token-level processing."""
    return repartition_by_keys(
        pages.extract_page_texts(_read_pages(spark, data_dir)), "record_id"
    )


def _load_extractor(spark: SparkSession, data_dir: str) -> terms.TermExtractor:
    return job.load_term_extractor(
        spark, table_path(data_dir, "stop_words"), table_path(data_dir, "lemma_forms")
    )


def _build_term_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_extractor(spark, data_dir).term_bags(_texts(spark, data_dir))


def _build_corpus(spark: SparkSession, data_dir: str) -> tfidf.Corpus:
    return tfidf.Corpus.build(_build_term_bags(spark, data_dir))


def wiki_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the TF-IDF job on the dump and return its matrix in long format."""
    dump, stop_words, dictionary = (
        table_path(data_dir, name)
        for name in ("wiki_dump", "stop_words", "lemma_forms")
    )
    return job.run(
        spark, dump, stop_words, get_output_path(spark, "wiki_tfidf_job"), dictionary
    )["matrix"].drop("doc_id")


@empty_if_no_training_data(
    "term string, place int, record_id bigint, title string, score double, tf bigint"
)
def wiki_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latent semantic index of the dump and return the top ten pages for each term."""
    dump, stop_words, dictionary = (
        table_path(data_dir, name)
        for name in ("wiki_dump", "stop_words", "lemma_forms")
    )
    return search.run(
        spark, dump, stop_words, get_output_path(spark, "wiki_search_job"), dictionary
    )["matches"]


def wiki_dump_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump files into one record per page."""
    return pages.read_dump(spark, table_path(data_dir, "wiki_dump")).selectExpr(
        "file_name", "xml AS page_xml"
    )


def wiki_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and markup of each non-empty page."""
    return pages.extract_page_fields(_read_pages(spark, data_dir))


def wiki_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text with the markup stripped."""
    return pages.extract_page_texts(_read_pages(spark, data_dir)).withColumnRenamed(
        "text", "plain_text"
    )


def wiki_rendered_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each page as readable text, preserving paragraphs, headings, lists and tables."""
    fields = pages.extract_page_fields(_read_pages(spark, data_dir))
    return fields.select(
        "record_id", "title", rendered_text(F.col("markup")).alias("rendered_text")
    )


def wiki_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each page using the ``lemma_forms`` dictionary."""
    return job.load_lemmatizer(spark, table_path(data_dir, "lemma_forms")).lemma_lists(
        _texts(spark, data_dir)
    )


def wiki_default_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each page using the built-in English rules, for dumps without a dictionary."""
    return job.load_lemmatizer(spark, None).lemma_lists(_texts(spark, data_dir))


def wiki_context_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence with the context-dependent lemma and part-of-speech tag of every word."""
    tagger = Tagger.build(
        read_table(spark, data_dir, "word_readings"),
        read_table(spark, data_dir, "tag_transitions"),
    )
    return tagger.tag_sentences(
        pages.extract_page_texts(
            pages.extract_landed_pages(read_table(spark, data_dir, "wiki_articles"))
        )
    )


def wiki_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's content terms, dropping pages with fewer than two."""
    return _load_extractor(spark, data_dir).term_lists(_texts(spark, data_dir))


def wiki_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deterministic matrix row ID and title."""
    return assign_stable_ids(
        _build_term_bags(spark, data_dir), ["record_id"], "doc_id"
    ).select("record_id", "doc_id", "title")


def wiki_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms with their term IDs."""
    return tfidf.build_vocabulary(_build_term_bags(spark, data_dir)).drop("df")


def wiki_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's vocabulary term counts as a sparse vector."""
    return _build_corpus(spark, data_dir).vectors().drop("weights")


def wiki_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and inverse document frequency of each vocabulary term."""
    return _build_corpus(spark, data_dir).vocabulary.table.select(
        "term_id", "term", "df", "idf"
    )


def wiki_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top ten terms by TF-IDF weight."""
    return (
        _build_corpus(spark, data_dir)
        .top_terms(NUM_TOP_TERMS)
        .select("record_id", "place", "title", "term", "weight")
    )


@empty_if_no_training_data(topics.CONCEPTS_SCHEMA)
def wiki_latent_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten latent concepts by singular value decomposition of the TF-IDF matrix."""
    return topics.compute_latent_concepts(
        _build_corpus(spark, data_dir), search.NUM_CONCEPTS, NUM_TOP_TERMS
    )


@empty_if_no_training_data(
    "record_id bigint, title string, cluster int, distance double"
)
def wiki_page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pages into ten topics."""
    return topics.cluster_documents(_build_corpus(spark, data_dir), NUM_TOPICS)
