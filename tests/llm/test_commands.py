"""End-to-end tests that run the operators through the CLI."""

import pytest

from lodemill.llm import queries
from lodemill.llm.__main__ import main
from lodemill.llm.documents import tokenizer_path
from lodemill.llm.toxicity import fit_toxicity
from tests.llm.support import make_documents_df
from tests.llm.test_classifiers import make_ids_df, make_toxic_corpus
from tests.support import sample_data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    "command",
    [
        "resample {data}/documents.parquet {data}/labels.parquet 50 {out}",
        "drop-near-copies {data}/documents.parquet {out} --max-distance 5",
        "group-embeddings {data}/embeddings.parquet {out} --threshold 0.45",
        "cut-repeats {data}/documents.parquet {out} --depth 100",
        "find-leaks {data}/documents.parquet {data}/benchmark.parquet {out}",
        "encode {data}/documents.parquet {pieces} {out}",
        "store-tokens {data}/documents.parquet {tokenizer} 2 {out}",
        "format-chats {data}/conversations.parquet {pieces} {out} --tokens 512",
    ],
    ids=lambda command: command.split()[0],
)
def test_commands_write_and_show_rows(spark, tmp_path, capsys, command):
    model_paths = {
        "pieces": tokenizer_path(queries.PIECE_MODEL_FILE),
        "tokenizer": tokenizer_path(queries.TOKENIZER_FILE),
    }
    main(
        [
            arg.format(
                data=sample_data_dir("sf0.001"), out=tmp_path / "out", **model_paths
            )
            for arg in command.split()
        ],
        spark,
    )
    assert (
        list(tmp_path.glob("out/**/*.parquet"))
        and capsys.readouterr().out.count("\n|") > 1
    )


def test_saved_toxicity_model_matches_in_memory_scores(spark, tmp_path):
    documents_df = make_documents_df(spark, make_toxic_corpus())
    confirmed_df = make_ids_df(spark, range(0, 200, 2))
    documents_df.write.parquet(f"{tmp_path}/documents")
    confirmed_df.write.parquet(f"{tmp_path}/confirmed")
    main(
        [
            "fit-toxicity",
            f"{tmp_path}/documents",
            f"{tmp_path}/confirmed",
            "0.2",
            f"{tmp_path}/model",
        ],
        spark,
    )
    main(
        [
            "score-toxicity",
            f"{tmp_path}/documents",
            f"{tmp_path}/model",
            f"{tmp_path}/scores",
        ],
        spark,
    )
    expected_df = documents_df.select(
        "doc_id", fit_toxicity(documents_df, confirmed_df, 0.2).score("text")
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores")
    ) == collect_sorted_rows(expected_df)


def test_strip_lines_does_not_double_count_reprocessed_batch(spark, tmp_path):
    for day in ("monday", "tuesday"):
        make_documents_df(spark, [(1, f"{day}\nfooter")]).write.parquet(
            f"{tmp_path}/{day}"
        )
    texts = []
    for run, day in enumerate(("monday", "monday", "tuesday")):
        paths = [f"{tmp_path}/{name}" for name in (day, "index", run)]
        main(["strip-lines", *paths, "--min-documents", "2"], spark)
        texts.append(spark.read.parquet(paths[2]).first().text)
    assert texts == ["monday\nfooter", "monday\nfooter", "tuesday"]
