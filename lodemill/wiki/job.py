"""Build a TF-IDF document-term matrix from XML dump files and a stop-word file."""

from pyspark.sql import SparkSession

from lodemill.functions import english
from lodemill.functions.vectors import sparse_vector
from lodemill.operators.terms import Lemmatizer, TermExtractor
from lodemill.operators.tfidf import VOCABULARY_SIZE, Corpus
from lodemill.plans.local import create_local_df
from lodemill.plans.numbering import assign_bucketed_ids
from lodemill.sources.lines import read_words
from lodemill.sources.tables import Tables, is_table, write_tables
from lodemill.sources.xml_records import RECORD_KEYS
from lodemill.wiki import pages

_DICTIONARY_SCHEMA = "form string, lemma string"


def load_lemmatizer(spark: SparkSession, dictionary: str | None) -> Lemmatizer:
    """Build a lemmatizer from a Parquet or TSV dictionary, or from the built-in English rules if none is given."""
    if dictionary is None:
        return Lemmatizer.build(
            create_local_df(spark, english.LEMMA_EXCEPTIONS, _DICTIONARY_SCHEMA),
            english.regular_base_form,
        )
    if is_table(dictionary):
        return Lemmatizer.build(spark.read.parquet(dictionary))
    return Lemmatizer.build(
        spark.read.csv(dictionary, _DICTIONARY_SCHEMA, sep="\t", quote="")
    )


def load_term_extractor(
    spark: SparkSession, stop_words: str, dictionary: str | None
) -> TermExtractor:
    """Build a term extractor from the given stop-word and dictionary paths."""
    return TermExtractor.build(
        load_lemmatizer(spark, dictionary), read_words(spark, stop_words)
    )


def run(
    spark: SparkSession,
    dump: str,
    stop_words: str,
    output: str,
    dictionary: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> Tables:
    """Build the TF-IDF matrix of a wiki dump, processing every page once.

    Writes these tables under ``output`` and returns them:

    - ``vocabulary``: the terms by ``term_id``, with their frequencies and IDF
    - ``documents``: the ``title`` of every ``doc_id``, excluding empty pages and those with fewer than two terms
    - ``vectors``: each document's term ``counts`` and TF-IDF ``weights`` as sparse MLlib vectors
    - ``matrix``: the same data in long format, one row per document and term
    """
    texts = assign_bucketed_ids(
        pages.extract_page_texts(pages.read_dump(spark, dump)), RECORD_KEYS, "doc_id"
    )
    bags = load_term_extractor(spark, stop_words, dictionary).term_bags(
        texts.drop(*RECORD_KEYS)
    )
    corpus = Corpus.build(bags.select("doc_id", "title", "bag"), vocabulary_size)
    num_terms = corpus.vocabulary.table.count()
    vectors = [
        sparse_vector(num_terms, "term_ids", name).alias(name)
        for name in ("counts", "weights")
    ]
    tables = {
        "vocabulary": corpus.vocabulary.table,
        "documents": corpus.bags.select("doc_id", "title"),
        "vectors": corpus.vectors().select("doc_id", *vectors),
        "matrix": corpus.entries(),
    }
    return write_tables(tables, output)
