"""Tests for markup, term extraction, POS tagging and topics. The malformed markup and the sentences are synthetic."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodemill.functions.rendering import rendered_text
from lodemill.functions.text import split_sentences
from lodemill.functions.wikitext import plain_text
from lodemill.operators import topics
from lodemill.operators.batches import to_list_array
from lodemill.operators.tagging import Tagger
from lodemill.operators.terms import Lemmatizer, TermExtractor
from lodemill.operators.tfidf import Corpus
from lodemill.plans.local import create_local_df
from lodemill.wiki import job, queries, search, sql
from tests.support import (
    sample_data_dir,
    physical_plan,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
)

PLAIN_TEXT_CASES = {
    "One\nline.\n\n\nNext ''one'' '''here'''.": "One line.\nNext one here.",
    "Intro\n== Head = ing ==\nBody<br/>more\n----\n__TOC__End": "Intro\nHead = ing\nBody\nmore\nEnd",
    "* a\n** b\n* c\nafter": "• a\n  • b\n• c\nafter",
    "# a\n## b\n## c\n#* d\n# e\n## f\n\n# again": "1. a\n  1. b\n  2. c\n  • d\n2. e\n  1. f\n1. again",
    "####### a\n####### b\n*****#c": "            1. a\n            2. b\n          1. c",
    "; term\n: meaning": "term\nmeaning",
    "a&nbsp;b &eacute; &#65;&#x1F332; &amp;lt; &bogus; &#xD800; R&D": "a\xa0b é A🌲 &lt; &bogus; &#xD800; R&D",
    "<nowiki>[[not]] {{a}} <!-- link --></nowiki> <!-- <nowiki> -->x": "[[not]] {{a}} <!-- link --> x",
    "<pre>* two  spaces\n* &lt;</pre>": "* two  spaces\n* <",
    "a" + "{{x|" * 40 + "{y} {{{1}}}" + "}}" * 40 + "b": "ab",
    "[[Page|label]]s [[File:a.png|thumb|A [[b|cat]]]] [[File:b.png|thumb|90px]][[Category:C]]": "labels A cat",
    "[https://a.example the site] [http://b.example] [sic]": "the site [sic]",
    "a<ref name=x>note</ref> b<ref name=x /> c<ref>open d<ref>note</ref>.": "a b c open d.",
    "kept {{open [[link]] and ]] [[ text <!-- hidden to the end": "kept open link and text",
    '{| class="t"\n|+ Title\n|-\n! A !! B\n|-\n| align="right" | 1\n| 2\n|}\nafter': "Title\nA\tB\n1\t2\nafter",
    "{|\n| a || b\nprose || after": "a\tb\nprose || after",
    "#REDIRECT [[Other page]]": "Redirect to: Other page",
    "{{stub}}": "",
}


def make_text_df(spark, values):
    return create_local_df(spark, enumerate(values), "id int, text string")


def extractor(spark, stop_words=(), **options):
    stop_words_df = create_local_df(
        spark, [(word,) for word in stop_words], "word string"
    )
    return TermExtractor.build(
        Lemmatizer.build(create_local_df(spark, [], "form string, lemma string")),
        stop_words_df,
        **options,
    )


@pytest.fixture(scope="module")
def renderings(spark):
    return dict(
        collect_sorted_rows(
            make_text_df(spark, PLAIN_TEXT_CASES).select(
                "text", rendered_text(F.col("text"))
            )
        )
    )


@pytest.mark.parametrize("markup", PLAIN_TEXT_CASES, ids=range(len(PLAIN_TEXT_CASES)))
def test_markup_renders_to_expected_text(renderings, markup):
    assert renderings[markup] == PLAIN_TEXT_CASES[markup]


@pytest.mark.parametrize("convert", [plain_text, rendered_text])
def test_long_pages_with_unclosed_markup_are_not_truncated(spark, convert):
    pages = [
        "</ref> |} ]] }} " + f"{token} word " * 50_000 + "end"
        for token in ("<ref>", "\n{|", "[[a|", "{{", "\n#")
    ]
    suffixes_df = (
        make_text_df(spark, pages)
        .repartition(4)
        .select(F.right(convert(F.col("text")), F.lit(8)))
    )
    assert collect_sorted_rows(suffixes_df) == [("word end",)] * len(pages)


def test_stop_words_are_case_sensitive_unless_case_folded(spark):
    pages_df = make_text_df(spark, ["The the ox b2b Café river"])
    assert extractor(spark, ["the"]).term_lists(pages_df).first().terms == [
        "the",
        "café",
        "river",
    ]
    assert extractor(spark, ["THE"], fold_stop_words=True).term_lists(
        pages_df
    ).first().terms == ["café", "river"]


def test_english_words_are_lemmatized_without_dictionary(spark):
    words = "Cities tried boxes glasses rivers stopped running created settled making hoped opened singing played was"
    expected_lemmas = (
        "city try box glass river stop run create settle make hope open sing play be"
    )
    unchanged = "Paris this bus class king thing need red news 1990s cafés"
    lemmas = (
        job.load_lemmatizer(spark, None)
        .lemma_lists(make_text_df(spark, [f"{words} {unchanged}"]))
        .first()
        .lemmas
    )
    assert lemmas == f"{expected_lemmas} {unchanged}".split()


def test_row_wise_queries_and_vectorization_do_not_shuffle(spark, sample_dir):
    corpus = Corpus.build(extractor(spark).term_bags(make_text_df(spark, ["oak elm"])))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        row_wise_queries = (
            queries.wiki_page_fields,
            queries.wiki_plain_text,
            queries.wiki_rendered_text,
        )
        dfs = [
            query(spark, sample_dir)
            for query in (*row_wise_queries, queries.wiki_context_lemmas)
        ]
        assert not any(
            "Exchange" in physical_plan(df)
            for df in (*dfs, corpus.vectors(), corpus.top_terms(1))
        )


def test_terms_do_not_depend_on_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert extractor(spark).term_lists(
            make_text_df(spark, ["IRÈNE IRIS"])
        ).first().terms == ["irène", "iris"]
    finally:
        locale.setDefault(original_locale)


def test_vocabulary_limit_breaks_ties_by_term_and_keeps_empty_vectors(spark):
    bags_df = extractor(spark).term_bags(
        make_text_df(spark, ["zzz zzz zzz bbb aaa", "aaa ccc", "ddd eee", "lonely"])
    )
    corpus = Corpus.build(bags_df, vocabulary_size=3)
    assert corpus.terms() == ["zzz", "aaa", "bbb"]
    first_vector, _, empty_vector = collect_sorted_rows(corpus.vectors())
    assert first_vector == (
        0,
        [0, 1, 2],
        [3, 1, 1],
        pytest.approx([3 * np.log(2), np.log(4 / 3), np.log(2)]),
    )
    assert empty_vector == (2, [], [], [])


def test_sentences_are_not_split_at_initials_or_before_lowercase(spark):
    sentences = (
        make_text_df(spark, ['J. Doe left, e.g. early. "Why?" Because! 終。次'])
        .select(split_sentences("text"))
        .first()[0]
    )
    assert sentences == ["J. Doe left, e.g. early.", '"Why?"', "Because!", "終。", "次"]


def build_tagger(spark, lexicon, transitions):
    return Tagger.build(
        create_local_df(
            spark, lexicon, "form string, pos string, lemma string, cost int"
        ),
        create_local_df(
            spark, transitions, "previous_pos string, pos string, cost int"
        ),
    )


def test_tagger_disambiguates_words_by_context(spark):
    lexicon = [
        ("leaves", "noun", "leaf", 1),
        ("leaves", "verb", "leave", 2),
        ("leaves", "verb", "dearer", 3),
    ]
    lexicon += [
        ("The", "determiner", "the", 0),
        ("she", "pronoun", "she", 0),
        ("she", None, "x", 0),
    ]
    transitions = [
        ("determiner", "noun", 1),
        ("pronoun", "verb", 1),
        ("verb", "noun", 4),
        ("verb", "verb", None),
    ]
    tagged_df = build_tagger(spark, lexicon, transitions).tag_sentences(
        make_text_df(spark, ["The leaves. She leaves Owls.", "..."])
    )
    assert collect_sorted_rows(tagged_df.drop("tokens")) == [
        (0, 0, ["the", "leaf"], ["determiner", "noun"]),
        (0, 1, ["she", "leave", "Owls"], ["pronoun", "verb", "noun"]),
    ]


def test_tagger_finds_minimum_cost_sequence(spark):
    rng = random.Random(3)
    emissions = {(form, tag): rng.randrange(10**6) for form in "abcd" for tag in "xyz"}
    transitions = {
        (prev_tag, tag): rng.randrange(10**6)
        for prev_tag in ("start", *"xyz")
        for tag in "xyz"
    }
    tagger = build_tagger(
        spark,
        [(*key, "", emissions[key]) for key in emissions],
        [(*key, transitions[key]) for key in transitions],
    )
    pages_df = make_text_df(
        spark,
        [
            " ".join(rng.choices("abcd?", k=rng.randint(1, 6))).replace("?", "e")
            for _ in range(60)
        ],
    )
    for tokens, tags in collect_sorted_rows(
        tagger.tag_sentences(pages_df).select("tokens", "tags")
    ):
        costs = {
            path: sum(map(transitions.get, zip(("start", *path), path)))
            + sum(emissions.get(key, 0) for key in zip(tokens, path))
            for path in itertools.product("xyz", repeat=len(tokens))
        }
        assert costs[tuple(tags)] == min(costs.values())


def test_all_tokens_are_tagged_and_lemmas_depend_on_context(spark, sample_dir):
    tokens_df = queries.wiki_context_lemmas(spark, sample_dir).select(
        F.inline(F.arrays_zip("tokens", "lemmas", "tags"))
    )
    tokens_df = tokens_df.toPandas()
    assert tokens_df.notna().all(axis=None) and tokens_df.tags.nunique() == 8
    assert (tokens_df.groupby("tokens").lemmas.transform("nunique") > 1).mean() > 0.05


def test_every_document_has_unique_id(spark, odd_dir):
    rows = queries.wiki_document_ids(spark, odd_dir).collect()
    documents = fetch_sql_rows(
        odd_dir, f"SELECT record_id, title FROM ({sql.TERM_LISTS})"
    )
    assert sorted((row.record_id, row.title) for row in rows) == sorted(documents)
    assert len({row.doc_id for row in rows if row.doc_id >= 0}) == len(documents)


def tfidf_matrix(data_dir):
    idf = [
        row[-1]
        for row in sorted(fetch_sql_rows(data_dir, sql.INVERSE_DOCUMENT_FREQUENCIES))
    ]
    documents = sorted(fetch_sql_rows(data_dir, sql.TERM_FREQUENCIES))
    counts = np.zeros((len(documents), len(idf)))
    for row, (_, _, term_ids, frequencies) in zip(counts, documents, strict=True):
        row[term_ids] = frequencies
    return [document[0] for document in documents], counts * idf


def test_latent_concepts_match_dense_svd(spark):
    _, singular_values, singular_vectors = np.linalg.svd(
        tfidf_matrix(sample_data_dir("sf0.001"))[1], full_matrices=False
    )
    concepts = sorted(
        queries.wiki_latent_concepts(spark, sample_data_dir("sf0.001")).collect()
    )
    assert [concept.singular_value for concept in concepts] == pytest.approx(
        singular_values[:10]
    )
    for concept, vector in zip(concepts, singular_vectors[:10], strict=True):
        np.testing.assert_allclose(
            concept.term_weights,
            vector * np.sign(vector[np.abs(vector).argmax()]),
            atol=1e-4,
        )


def test_concept_count_is_limited_by_matrix_rank(spark):
    corpus = Corpus.build(
        extractor(spark).term_bags(
            make_text_df(spark, ["oak oak elm", "oak oak elm", "cod eel"])
        )
    )
    concepts = sorted(
        topics.compute_latent_concepts(corpus, count=10, terms_per_concept=1).collect()
    )
    assert len(concepts) == 2 and concepts[1].top_terms == ["oak"]


def normalized_document_vectors(data_dir):
    ids, matrix = tfidf_matrix(data_dir)
    norms = np.linalg.norm(matrix, axis=1)
    return np.array(ids)[norms > 0].tolist(), matrix[norms > 0] / norms[norms > 0, None]


def test_page_clusters_are_coherent_and_converged(spark, sample_dir):
    ids, unit_vectors = normalized_document_vectors(sample_dir)
    rows = sorted(queries.wiki_page_clusters(spark, sample_dir).collect())
    assert [row.record_id for row in rows] == ids
    labels = np.array([row.cluster for row in rows])
    similarities = unit_vectors @ unit_vectors.T
    off_diagonal = ~np.eye(len(ids), dtype=bool)
    assert (
        similarities[off_diagonal & (labels[:, None] == labels)].mean()
        >= 1.5 * similarities[off_diagonal].mean()
    )
    centroids = {
        cluster: unit_vectors[labels == cluster].mean(axis=0) for cluster in set(labels)
    }
    distances = np.array(
        [
            np.linalg.norm(unit_vectors - centroid, axis=1)
            for centroid in centroids.values()
        ]
    )
    np.testing.assert_allclose(
        [row.distance for row in rows], distances.min(axis=0), atol=1e-6
    )


def test_search_returns_nearest_pages_in_latent_space(spark, sample_dir):
    ids, matrix = tfidf_matrix(sample_dir)
    concepts = np.linalg.svd(matrix, full_matrices=False).Vh[:10].T
    term_vectors, page_vectors = (
        vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for vectors in (concepts, matrix @ concepts)
    )
    similarities = term_vectors @ page_vectors.T
    term_ids = dict(
        fetch_sql_rows(sample_dir, f"SELECT term, term_id FROM ({sql.VOCABULARY})")
    )
    results = queries.wiki_search_job(spark, sample_dir).toPandas()
    term_idx = results.term.map(term_ids)
    page_idx = np.searchsorted(ids, results.record_id)
    assert (
        len(results)
        == len(set(zip(term_idx, page_idx)))
        == 10 * (np.linalg.norm(concepts, axis=1) >= 1e-9).sum()
    )
    np.testing.assert_allclose(
        results.score, similarities[term_idx, page_idx], atol=1e-3
    )
    np.testing.assert_allclose(
        results.score,
        -np.sort(-similarities, axis=1)[term_idx, results.place - 1],
        atol=1e-3,
    )
    assert ((results.tf > 0) == (matrix[page_idx, term_idx] > 0)).all() and (
        results.tf > 0
    ).mean() >= 3 * (matrix > 0).mean()


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tfidf_weighting_of_long_documents_uses_bounded_memory(spark, monkeypatch):
    bag = [(f"term{i}", 1 + i % 3) for i in range(1000)]
    corpus = Corpus.build(
        create_local_df(
            spark, [(1, bag)], "id bigint, bag array<struct<term: string, tf: bigint>>"
        )
    )
    [batch] = corpus.bags.toArrow().take([0] * 2000).to_batches()
    monkeypatch.setattr(type(corpus.bags), "mapInArrow", lambda _, func, schema: func)
    compute_weights = corpus._rows(heaviest_first=False)
    num_entries, peak_bytes = measure_peak_memory(
        lambda: sum(len(chunk["row"].flatten()) for chunk in compute_weights([batch]))
    )
    assert num_entries == 2000 * 1000 and peak_bytes < 8 << 20


def test_concept_projection_of_long_documents_uses_bounded_memory():
    lengths = np.full(2000, 1000)
    concepts = np.random.default_rng(3).normal(size=(2, 1000))
    indices = np.tile(np.arange(1000), 2000)
    values = np.repeat(np.arange(2000.0), 1000)
    vectors = pa.StructArray.from_arrays(
        [to_list_array(indices, lengths), to_list_array(values, lengths)],
        ["indices", "values"],
    )
    projections, peak_bytes = measure_peak_memory(
        lambda: search.project_onto_concepts(vectors, concepts)
    )
    np.testing.assert_allclose(
        projections.to_pylist(), np.outer(np.arange(2000), concepts.sum(axis=1))
    )
    assert peak_bytes < 8 << 20
