"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, decontaminate and tokenize (SentencePiece)."""

from pyspark.sql import DataFrame, SparkSession

from lodemill.llm import stages
from lodemill.plans.storage import get_output_path, scratch_scope
from lodemill.sources.tables import read_table, write_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.strip_boilerplate),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet and read back by the next stage.
    """
    output_dir = get_output_path(spark, "corpus_pipeline")
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            documents = write_table(
                stage(spark, documents, sf_dir), f"{output_dir}/{name}"
            )
    return documents
