"""End-to-end CLI tests for the five jobs, from raw input files to output reports."""

import re
from pathlib import Path

import pytest

from lodemill.cli import main
from lodemill.commands import merge_plays, discover_queries
from lodemill.errors import FileChangedError
from lodemill.linkage import sql as linkage_sql
from lodemill.linkage.pairs import pair_table
from lodemill.music import sql as music_sql
from lodemill.sources.versions import Versions
from lodemill.wiki import sql as wiki_sql
from tests.odd_tables import make_page_xml
from tests.support import (
    assert_matches_sql,
    sample_data_dir,
    export_files,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def small_dir():
    return sample_data_dir("sf0.001")


def test_linkage_from_csv_files(spark, small_dir, tmp_path, capsys):
    main(
        [
            "linkage",
            export_files(small_dir, "pair_lines", tmp_path / "pairs"),
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/crosstab"),
        small_dir,
        linkage_sql.DELIVERED_CROSSTAB,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/schema"),
        small_dir,
        linkage_sql.INFERRED_TYPES,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/line_preview"),
        small_dir,
        linkage_sql.LINE_PREVIEW,
    )
    preview_df = spark.read.parquet(f"{tmp_path}/out/preview").drop(
        "line_id", "file_name"
    )
    assert_matches_sql(preview_df, small_dir, linkage_sql.FIRST_PAIRS)
    assert "non_matches" in capsys.readouterr().out


def test_recommender_from_text_files(spark, small_dir, tmp_path):
    export_files(small_dir, "play_lines", tmp_path / "user_artist_data.txt")
    export_files(small_dir, "artist_lines", tmp_path / "artist_data.txt")
    export_files(small_dir, "alias_lines", tmp_path / "artist_alias.txt")
    main(
        [
            "recommend",
            str(tmp_path),
            f"{tmp_path}/out",
            "--user-id",
            "2093760",
            "--seed",
            "1",
        ],
        spark,
    )
    artist_lookup_df = spark.read.parquet(f"{tmp_path}/out/artist_lookup").select(
        "artist_id", "name"
    )
    assert_matches_sql(artist_lookup_df, small_dir, music_sql.SAMPLE_ARTIST_ROWS)
    id_ranges_df = spark.read.parquet(f"{tmp_path}/out/id_ranges").drop("bad_lines")
    assert_matches_sql(
        id_ranges_df,
        small_dir,
        f"SELECT * EXCLUDE (bad_lines) FROM ({music_sql.ID_RANGES})",
    )
    report_df = spark.read.parquet(f"{tmp_path}/out/user_report")
    history_sql = f"""
        SELECT artist_id, coalesce(list(name ORDER BY line_id) FILTER (name IS NOT NULL), []) AS names
        FROM (SELECT DISTINCT artist_id FROM ({music_sql.CANONICAL_INCOMING_PLAYS}) WHERE user_id = 2093760)
        LEFT JOIN ({music_sql.CATALOGUE}) USING (artist_id) GROUP BY artist_id
    """
    assert_matches_sql(
        report_df.filter("section = 'history'").select("artist_id", "names"),
        small_dir,
        history_sql,
    )
    ranks, scores = zip(
        *collect_sorted_rows(
            report_df.filter("section = 'recommended'").select("place", "score")
        ),
        strict=True,
    )
    assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)


def test_clustering_from_csv_files(spark, sample_dir, tmp_path):
    main(
        [
            "cluster",
            export_files(sample_dir, "connection_lines", tmp_path / "traffic"),
            f"{tmp_path}/out",
        ],
        spark,
    )
    sweep = sorted(spark.read.parquet(f"{tmp_path}/out/sweep").collect())
    assert [row.k for row in sweep] == [60, 90, 120, 150, 180, 210, 240, 270]
    assert all(
        row.k / 2 < row.clusters <= row.k and row.silhouette > 0.2 for row in sweep
    )
    assert sweep[-1].cost < sweep[0].cost


def test_tfidf_from_xml_files(spark, small_dir, tmp_path):
    stop_words_path = tmp_path / "stop.txt"
    dictionary_path = tmp_path / "lemmas.tsv"
    stop_words_path.write_text(
        "".join(
            f"{word}\n"
            for (word,) in fetch_sql_rows(small_dir, "SELECT word FROM stop_words")
        )
    )
    entries = fetch_sql_rows(small_dir, "SELECT form, lemma FROM lemma_forms")
    dictionary_path.write_text(
        "".join(f"{form}\t{lemma or ''}\n" for form, lemma in entries)
    )
    dump_dir = export_files(small_dir, "wiki_dump", tmp_path / "dump")
    main(
        [
            "tfidf",
            dump_dir,
            str(stop_words_path),
            f"{tmp_path}/out",
            "--dictionary",
            str(dictionary_path),
        ],
        spark,
    )
    matrix_df = spark.read.parquet(f"{tmp_path}/out/matrix")
    assert_matches_sql(matrix_df.drop("doc_id"), small_dir, wiki_sql.TFIDF_MATRIX)
    vector_entries = {
        (doc_id, term_id, counts[term_id], weights[term_id])
        for doc_id, counts, weights in spark.read.parquet(
            f"{tmp_path}/out/vectors"
        ).collect()
        for term_id in counts.indices.tolist()
    }
    assert vector_entries == set(
        collect_sorted_rows(matrix_df.select("doc_id", "term_id", "tf", "weight"))
    )


def test_merge_pairs_is_idempotent(spark, small_dir, tmp_path):
    source_dir = export_files(small_dir, "pair_lines", tmp_path / "pairs")
    for _ in range(2):
        main(
            [
                "merge-pairs",
                source_dir,
                f"{tmp_path}/table",
                "--initial",
                f"{small_dir}/record_pairs.parquet",
            ],
            spark,
        )
    table = pair_table(Versions(spark, f"{tmp_path}/table"))
    assert table.versions.numbers() == range(2)
    assert_matches_sql(table.rows(), small_dir, linkage_sql.MERGED_PAIRS)


def test_merge_tracks_files_by_path_and_rejects_modified_files(spark, tmp_path):
    (tmp_path / "aliases.txt").write_text("11\t10\n")

    def write_and_merge(day: str, plays: str) -> list[tuple]:
        (tmp_path / day).mkdir(exist_ok=True)
        (tmp_path / day / "user_artist_data.txt").write_text(plays)
        outputs = merge_plays(
            spark, f"{tmp_path}/{day}", f"{tmp_path}/aliases.txt", f"{tmp_path}/table"
        )
        return collect_sorted_rows(outputs["totals"].drop("action"))

    assert write_and_merge("monday", "1 10 2\n") == [(1, 10, 2)]
    assert (
        write_and_merge("tuesday", "1 11 5\n")
        == write_and_merge("tuesday", "1 11 5\n")
        == [(1, 10, 7)]
    )
    with pytest.raises(FileChangedError, match="monday/user_artist_data.txt"):
        write_and_merge("monday", "1 10 3\n")


def test_search_from_xml_files_with_the_default_lemmas(spark, tmp_path):
    texts = ["oaks elms", "elms ashes", "cods eels", "eels rays"]
    (tmp_path / "dump.xml").write_text(
        "".join(make_page_xml(text, text) for text in texts)
    )
    (tmp_path / "stop.txt").write_text("the\n")
    main(
        ["search", f"{tmp_path}/dump.xml", f"{tmp_path}/stop.txt", f"{tmp_path}/out"],
        spark,
    )
    matches = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/matches")
        .filter("term = 'oak'")
        .select("place", "title", "tf")
    )
    assert matches[0] == (1, "oaks elms", 1) and [tf for *_, tf in matches[1:]] == [
        0,
        0,
        0,
    ]


def test_watch_plays_respects_files_per_batch(spark, small_dir, tmp_path):
    input_dir = export_files(small_dir, "play_lines", tmp_path / "inbox")
    main(
        [
            "watch-plays",
            input_dir,
            f"{tmp_path}/out",
            f"{small_dir}/alias_lines.parquet",
            "--files-per-batch",
            "3",
        ],
        spark,
    )
    assert len(list(tmp_path.glob("out/batches/*/*/changes"))) == 2


@pytest.mark.parametrize(
    "command",
    [
        "ingest artist_lines {data}/artist_lines.parquet {out}",
        "merge-plays {data}/play_lines.parquet {data}/alias_lines.parquet {out} --initial {data}/plays.parquet",
        "watch-pair-crosstab {data}/record_pairs.parquet {out}",
        "watch-pair-links {data}/pair_lines.parquet {out}",
        "watch-labels {data}/net_connections.parquet {out}",
        "watch-alerts {data}/connection_lines.parquet {out} {data}/net_connections.parquet",
        "watch-centres {data}/connection_lines.parquet {out} {data}/net_connections.parquet",
        "watch-terms {data}/wiki_dump.parquet {out} {data}/stop_words.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_other_commands_write_and_show_rows(
    spark, small_dir, tmp_path, capsys, command
):
    main(
        [arg.format(data=small_dir, out=tmp_path / "out") for arg in command.split()],
        spark,
    )
    assert list(tmp_path.glob("out/**/*.parquet"))
    assert len(re.findall(r"(?m)^\|", capsys.readouterr().out)) > 1


def test_pair_profile_is_also_written_in_wide_format(spark, small_dir, tmp_path):
    main(["query", "pair_profile", small_dir, "--output", str(tmp_path)], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/pair_profile/wide"),
        small_dir,
        linkage_sql.WIDE_PROFILE,
    )


def test_readme_lists_every_named_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert set(discover_queries()) <= set(re.findall(r"`(\w+)`", readme))
