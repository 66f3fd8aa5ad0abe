"""Topic modelling: latent semantic analysis and document clustering."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodemill import DEFAULT_SEED
from lodemill.functions.vectors import sparse_vector
from lodemill.operators import clustering
from lodemill.operators.tfidf import Corpus
from lodemill.plans.local import create_local_df
from lodemill.plans.storage import cached_for_fit, materialize

CONCEPTS_SCHEMA = "concept int, singular_value double, top_terms array<string>, term_weights array<double>"

# Singular values below this fraction of the largest are rounding noise from a rank-deficient matrix.
_ZERO_TOLERANCE = 1e-6


def compute_latent_concepts(
    corpus: Corpus, count: int, terms_per_concept: int
) -> DataFrame:
    """Compute the ``count`` largest singular values of the TF-IDF matrix and their term weights.

    Each concept's sign is chosen so that its largest-magnitude entry is positive. The matrix stays distributed; only
    vocabulary-sized vectors are collected to the driver.
    """
    terms = corpus.terms()
    vector = sparse_vector(len(terms), "term_ids", "weights")
    rows = (
        corpus.vectors().filter(F.array_max("weights") > 0).select(vector.alias("row"))
    )
    with cached_for_fit(
        MLUtils.convertVectorColumnsFromML(rows), "documents with any weight"
    ) as matrix:
        svd = RowMatrix(matrix).computeSVD(
            min(count, len(terms)), rCond=_ZERO_TOLERANCE
        )
    concepts = []
    for concept_id, (sigma, weights) in enumerate(
        zip(svd.s.toArray(), svd.V.toArray().T, strict=True), 1
    ):
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        top_term_ids = np.argsort(-weights, kind="stable")[:terms_per_concept]
        concepts.append(
            (
                concept_id,
                float(sigma),
                [terms[term_id] for term_id in top_term_ids],
                weights.tolist(),
            )
        )
    return create_local_df(rows.sparkSession, concepts, CONCEPTS_SCHEMA)


def cluster_documents(corpus: Corpus, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each document's ``cluster`` and ``distance`` from Euclidean k-means on L2-normalized TF-IDF vectors.

    Sparse documents are nearly equidistant, so if centres are initialized from single documents, the first one to
    average a few of them attracts all the rest. The centres are therefore initialized by cosine k-means, which keeps
    their norms equal.
    """
    documents = materialize(corpus.unit_vectors())
    with cached_for_fit(
        documents.select("features"), "documents with any weight"
    ) as points:
        vector = sparse_vector(
            corpus.vocabulary.table.count(), "features.indices", "features.values"
        )
        cosine_model = KMeans(k=k, distanceMeasure="cosine", seed=seed).fit(
            points.select(vector.alias("features"))
        )
        [centres] = clustering.refine_centres(
            points, [np.array(cosine_model.clusterCenters())]
        )
    return clustering.assign_clusters(documents, centres).drop("features")
