"""Fuzz tests comparing the optimized regex patterns with their reference SQL on synthetic text."""

import random
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodemill.linkage import queries as linkage
from lodemill.linkage import sql as linkage_sql
from lodemill.music import queries as music
from lodemill.music import sql as music_sql
from lodemill.wiki import queries as wiki
from lodemill.wiki import sql as wiki_sql
from tests.odd_tables import make_page_xml
from tests.support import assert_matches_sql

MARKUP_TOKENS = "<!-- --> <ref> <ref/> <ref </ref> <b> < > / {{ }} { } {| |} | [[ ]] [ ] [http '' ' = - & é word".split()
NOISE_TOKENS = [*"\"',.+-e0?x \t\n", "", "99999999999", "1e400"]
VALID_LINES = {
    "pair_lines": '1,"2",0.5,?,1,,1,0,1,0,1,TRUE',
    "play_lines": "1 20 3",
    "artist_lines": "1\ta b",
    "alias_lines": "1\t2",
}
NUM_ROWS = 4000


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("scrambled")
    rng = random.Random(11)

    def mutate_line(line: str) -> str:
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(NOISE_TOKENS)
                + line[offset + rng.randrange(2) :]
            )
        return line

    def write_table(
        table: str, id_column: str, value_column: str, values: list[str]
    ) -> None:
        columns = {
            id_column: range(NUM_ROWS),
            "file_name": ["scrambled"] * NUM_ROWS,
            value_column: values,
        }
        pq.write_table(pa.table(columns), data_dir / f"{table}.parquet")

    for table, line in VALID_LINES.items():
        write_table(
            table, "line_id", "line", [mutate_line(line) for _ in range(NUM_ROWS)]
        )
    markups = [
        "".join(rng.choices([*MARKUP_TOKENS, " ", "\n"], k=rng.randrange(40)))
        for _ in range(NUM_ROWS)
    ]
    write_table(
        "wiki_dump",
        "record_id",
        "page_xml",
        [make_page_xml("Title", escape(markup)) for markup in markups],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(linkage.pairs_ingest, linkage_sql.DELIVERED_PAIRS, id="pairs"),
        pytest.param(music.plays_ingest, music_sql.DELIVERED_PLAYS, id="plays"),
        pytest.param(music.artists_ingest, music_sql.CATALOGUE, id="artists"),
        pytest.param(music.aliases_ingest, music_sql.ALIASES, id="aliases"),
        pytest.param(wiki.wiki_plain_text, wiki_sql.PLAIN_TEXTS, id="markup"),
    ],
)
def test_query_matches_reference_sql_on_fuzzed_input(spark, scrambled_dir, query, sql):
    assert_matches_sql(query(spark, scrambled_dir), scrambled_dir, sql)
