"""Tests for readers, ingestion and versioned tables. The malformed lines and XML are synthetic."""

import gzip
import random
import re
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from lodemill.cover.plots import read_with_ids
from lodemill.linkage.pairs import PAIR_FORMAT, pair_table
from lodemill.music.catalogue import Aliases
from lodemill.music.formats import ALIAS_FORMAT, ARTIST_FORMAT, PLAY_FORMAT
from lodemill.operators.profiling import describe_schema
from lodemill.plans.local import create_local_df
from lodemill.plans.storage import scratch_scope
from lodemill.sources import csv, filesystem
from lodemill.sources.lines import read_lines, read_words
from lodemill.sources.records import Field, bad_lines
from lodemill.sources.versions import Versions
from lodemill.sources.xml_records import read_xml_records, split_xml_fragments
from tests.support import (
    make_lines_df,
    physical_plan,
    collect_sorted_rows,
    list_scratch_tables,
    settings,
)


def split_size_conf(size_bytes: int) -> dict[str, int]:
    return {
        "spark.sql.files.maxPartitionBytes": size_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }


def spans(text: str) -> list[str]:
    return re.findall(r"(?s)<item>(?:(?!<item>).)*?</item>", text)


def random_xml_fragments(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    tokens = ["<item>", "</item>", "<ite", "<items>", "<", "é", "word ", "\n"]
    return ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(count)]


def test_line_ids_follow_file_order_across_input_splits(spark, tmp_path):
    plain_lines = [f"é {i}" for i in range(300)] + [""]
    gzip_lines = ["one", "two"]
    (tmp_path / "a.txt").write_text("\r\n".join(plain_lines) + "\r\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\n".join(gzip_lines).encode()))
    with settings(spark, split_size_conf(200)):
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [(row.line_id, row.line) for row in lines] == list(
        enumerate(plain_lines + gzip_lines, 1)
    )
    assert {row.file_name for row in lines} == {"a.txt", "b.txt.gz"}


def test_raw_files_are_not_materialized_and_ids_are_stable_after_config_change(
    spark, tmp_path
):
    (tmp_path / "a.xml").write_text(
        "".join(f"<item>{i}</item>\n" for i in range(1, 301))
    )
    with settings(spark, split_size_conf(200)), scratch_scope(spark):
        lines_df = read_lines(spark, f"{tmp_path}/a.xml")
        records_df = read_xml_records(spark, f"{tmp_path}/a.xml", "item")
        assert not list_scratch_tables(spark)
    assert (
        lines_df.filter("line = '<item>' || line_id || '</item>'").count()
        == records_df.count()
        == 300
    )


def test_stop_words_preserve_whitespace_and_case(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\nThe\n the\nthe\n")
    assert collect_sorted_rows(read_words(spark, str(tmp_path / "stop.txt"))) == [
        (" the",),
        ("The",),
        ("the",),
    ]


@pytest.mark.parametrize("size", [61, 10_000])
def test_xml_records_are_independent_of_split_size(spark, tmp_path, size):
    texts = [
        prefix + "".join(random_xml_fragments(1, 150)) + "<item>cut off"
        for prefix in ("", "<item>a</item>", "b</item>")
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.xml").write_text(text)
    with settings(spark, split_size_conf(size)):
        records = sorted(read_xml_records(spark, str(tmp_path), "item").collect())
    assert [record.xml for record in records] == [
        span for text in texts for span in spans(text)
    ]


def test_xml_records_can_span_fragments_but_not_files(spark):
    fragments = [
        (9_000 * i - 10**6, f"{i % 3}.xml", fragment)
        for i, fragment in enumerate(random_xml_fragments(2, 900))
    ]
    df = create_local_df(
        spark, fragments, "record_id bigint, file_name string, xml string"
    )
    file_texts = [
        "\n".join(fragment for _, _, fragment in fragments[file_index::3])
        for file_index in range(3)
    ]
    records = sorted(split_xml_fragments(df, "item").collect())
    assert [record.xml for record in records] == [
        span for text in file_texts for span in spans(text)
    ]


def test_csv_schema_is_inferred_and_conformed_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"id","share","blank"\n1,0.5,?\n')
    (tmp_path / "b.csv").write_text('"id","share","blank"\n2,?,?\n')
    df = csv.read_with_header(spark, str(tmp_path))
    inferred_schema = collect_sorted_rows(describe_schema(df).drop("nullable"))
    assert inferred_schema == [
        (1, "id", "int"),
        (2, "share", "double"),
        (3, "blank", "string"),
    ]
    conformed_df = csv.conform_to_schema(
        df, [Field("blank", "double"), Field("id", "bigint", required=True)]
    )
    assert (conformed_df.dtypes, collect_sorted_rows(conformed_df)) == (
        [("blank", "double"), ("id", "bigint")],
        [(None, 1), (None, 2)],
    )
    with pytest.raises(SparkRuntimeException, match="share needs a value"):
        csv.conform_to_schema(df, [Field("share", "double", required=True)]).collect()


def test_headerless_csv_columns_are_named_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,tcp\n2,udp\n")
    df = csv.read_by_position(spark, str(tmp_path), ["duration", "protocol"])
    assert (df.dtypes, df.count()) == ([("duration", "int"), ("protocol", "string")], 2)


def test_empty_csv_returns_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert read_with_ids(spark, str(tmp_path)).collect() == []


def test_artist_names_are_trimmed_but_keep_inner_whitespace(spark):
    lines_df = make_lines_df(
        spark, ["10\t Blue Owls ", "11\tA\tB", "12\t", "13", " 14\tName"]
    )
    names = collect_sorted_rows(
        ARTIST_FORMAT.parse(lines_df).select("artist_id", "name")
    )
    assert names == [(10, "Blue Owls"), (11, "A\tB"), (12, "")]


def test_bad_lines_are_quarantined_with_their_reason(spark, tmp_path):
    lines = [
        "id_1,id_2",
        "1,2,?,?,1,?,1,1,1,1,1,TRUE",
        "1,?,?,?,1,?,n/a,1,1,1,1,TRUE",
        "1,2",
        None,
    ]
    output_path = str(tmp_path / "pairs")
    assert [
        row.line_id
        for row in PAIR_FORMAT.ingest(
            make_lines_df(spark, lines), output_path
        ).collect()
    ] == [2]
    assert collect_sorted_rows(
        bad_lines(spark.read.parquet(output_path)).drop("file_name")
    ) == [
        (3, lines[2], "id_2 is missing; cmp_sex is not a valid int"),
        (4, "1,2", "expected 12 fields, found 2"),
        (5, None, "the line is unreadable"),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        PAIR_FORMAT.ingest(make_lines_df(spark, lines), output_path)


def test_strict_ingestion_fails_on_bad_lines_but_not_on_skipped_ones(spark, tmp_path):
    assert (
        ALIAS_FORMAT.ingest(
            make_lines_df(spark, ["1\t2", "\t3"]), str(tmp_path / "sound"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="bad line 2 in part.txt"):
        ALIAS_FORMAT.ingest(
            make_lines_df(spark, ["1\t2", "x\t3"]),
            str(tmp_path / "broken"),
            strict=True,
        )


def test_filtering_valid_lines_does_not_repeat_validation(spark):
    plan = physical_plan(
        PLAY_FORMAT.parse(make_lines_df(spark, ["1 2 3"]).repartition(2))
    )
    assert (
        plan.count("RLIKE(_tidied")
        == plan.count("split(_tidied")
        == plan.count("is not a valid")
        == 1
    )


def test_failed_commit_does_not_create_version(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        store.commit(
            0,
            {
                "a": spark.range(1),
                "b": spark.range(1).select(F.raise_error("stopped").cast("int")),
            },
        )
    assert not store.numbers()
    store.commit(0, {"a": spark.range(2)})
    assert store.latest("a").count() == 2
    with pytest.raises(FileExistsError):
        store.commit(0, {"a": spark.range(3)})


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 8, 1000])
def test_latest_version_is_found_without_full_listing(spark, tmp_path, count):
    for version in range(count):
        filesystem.create_marker(spark, f"{tmp_path}/{version:010d}/attempt/_COMMITTED")
    with patch.object(filesystem, "glob", wraps=filesystem.glob) as glob_spy:
        assert Versions(spark, str(tmp_path)).numbers() == range(count)
    assert glob_spy.call_count <= 21


def test_first_upsert_creates_table(spark, tmp_path):
    table = pair_table(Versions(spark, str(tmp_path)))
    table.absorb(
        make_lines_df(
            spark, ["1,2,?,?,1,?,1,1,1,1,1,TRUE", "1,2,?,?,0,?,1,1,1,1,1,FALSE"]
        )
    )
    assert collect_sorted_rows(
        table.rows().select("id_1", "id_2", "is_match", "action")
    ) == [(1, 2, False, "inserted")]
