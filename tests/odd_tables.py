"""Edge-case rows for the sample tables. All rows, including the corrupted text, are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
LARGE_ID = 2**40


def make_page_xml(
    title: str | None, text: str, attributes: str = ' xml:space="preserve"'
) -> str:
    title_element = "" if title is None else f"<title>{title}</title>"
    return f"<page>{title_element}<revision><text{attributes}>{text}</text></revision></page>"


def make_connection_line(**overrides: str) -> str:
    """Build a CSV line for a normal web connection. A keyword such as ``at4`` overrides the field at that index."""
    defaults = ["0", "tcp", "web", "done", *["1"] * 37, "normal"]
    return ",".join(
        overrides.get(f"at{index}", default) for index, default in enumerate(defaults)
    )


_LINES = {
    "pair_lines": [
        '"7","+8","1.","?",".5e1","","-0",1,1,1,1,tRuE',
        "7,8,1,?,1,?,1,1,1,1,?,FALSE",
        "8,7,1,?,1,?,1,1,1,1,1,TRUE",
        "9,9,1,?,1,?,1,1,1,1,1,TRUE",
        "-2147483648,2147483647,?,?,?,?,?,?,?,?,?,false",
        "2147483648,1,1,?,1,?,1,1,1,1,1,TRUE",
        "1,2,NaN,?,1,?,1,1,1,1,1,TRUE",
        "1,2,1,1e999,1,?,1,1,1,1,1,TRUE",
        "1,2,1,?,1d,?,1,1,1,1,1,TRUE",
        "1,2,1,?,1,?, 1,1,1,1,1,TRUE",
        "1,2,1,?,1,?,1,١,1,1,1,TRUE",
        '1,2,1,?,1,?,1,1,""1"",",1,TRUE',
        "1,2,1,?,1,?,1,1,1,1,1,TRUE\n",
        "1,2,1,?,1,?,1,1,1,1,1,yes",
        "1,?,1,?,1,?,1,1,1,1,1,TRUE",
        "ID_1,ID_2",
        "note on id_1",
    ],
    "play_lines": [
        "1 10 3   ",
        "+1 011 -3",
        "1 12 0",
        "1 10",
        "1 10 3 4",
        "1  10 3",
        " 1 10 3",
        "1 10 3\t",
        "1 10 1.5",
    ]
    + ["5 10 2147483647"] * 3
    + ["-5 2147483648 1", "-7 10 x"],
    "artist_lines": [
        "10\t \x01Blue Owls\t ",
        "10\tBlue Owls",
        "11\tA\tB",
        "12\t",
        "13",
        "x\tName",
        " 14\tName",
    ]
    + ["2147483648\tName", "+15\t\xa0Owls\xa0", "\tName"],
    "alias_lines": [
        "11\t9",
        "+011\t10\t\t",
        "12\t11",
        "20\t21",
        "21\t22",
        "22\t21",
        "23\t23",
        "24\t23",
    ]
    + ["\t10", "\tx\t", "\t", "\t\t5", "11\t", "1\t2\t3", "x\t1", "30 \t31"],
    "connection_lines": [
        make_connection_line(),
        make_connection_line(at1="TCP"),
        make_connection_line(at2='"web"', at41=""),
        make_connection_line(at4="9223372036854775807", at19="5"),
        make_connection_line(at4="9223372036854775808"),
        make_connection_line(at0="2147483648"),
        make_connection_line(at0=""),
        make_connection_line(at24="Infinity"),
        make_connection_line(at41="normal,extra"),
    ],
}

_PAIRS = [
    {
        "id_1": LARGE_ID,
        "id_2": -3,
        "cmp_lname_c1": NAN,
        "cmp_bd": 1,
        "cmp_bm": 1,
        "cmp_by": 1,
        "cmp_plz": 1,
    },
    {"id_1": -3, "id_2": 7, "cmp_lname_c1": 9.5, "cmp_fname_c1": -INFINITY},
    *[{"id_1": 7, "id_2": 8, "cmp_lname_c1": INFINITY, "cmp_plz": None}] * 2,
    {"id_1": 5, "id_2": 5, "cmp_by": 4},
]
_PLAYS = [
    *[
        {"user_id": LARGE_ID, "artist_id": artist_id, "play_count": 2**31 - 1}
        for artist_id in (10, 10, 11, 12, -LARGE_ID)
    ],
    {"user_id": 1, "artist_id": 10, "play_count": -3},
    {"user_id": 2, "artist_id": 99, "play_count": 0},
]
_PLOTS = [
    {"elevation": -1, "cover_type": 7},
    {"elevation": -9999, "cover_type": 0},
    {"elevation": None, "slope": None, "cover_type": 99},
    {
        "soil_type_0": -1,
        "soil_type_1": None,
        "wilderness_area_0": 1,
        "wilderness_area_1": 1,
        "cover_type": None,
    },
]
_CONNECTIONS = [
    {"serror_rate": NAN},
    {"rerror_rate": -INFINITY, "captured_at": None},
    {"service": "", "label": ""},
    {"service": "\uffee", "label": "\uffee", "src_bytes": 2**50},
    {"service": "𝔴eb", "label": "𝔴", "captured_at": datetime(1969, 12, 31, 23, 59, 59)},
    {"flag": None, "label": None},
]
_XML_FRAGMENTS = [
    "stray </page> before any page",
    make_page_xml(
        "A &amp;lt; B",
        "Café ÉCOLE b2b 𝔴𝔬𝔯𝔡 𝔴𝔬 e\u0301tude don't well-known ١٢٣ x²y",
        ' bytes="5"',
    ),
    make_page_xml(None, "untitled words here", ""),
    make_page_xml(
        "", "{{a|{{b|{{c|{{d|{{e|{{f}}}}}}}}}}}} [[a|b|label [[inner|word]]]]"
    ),
    make_page_xml(
        "Links", "[http://x.example some label] [http://y] '=='=== ''\t\x0b{|\n|}ten"
    ),
    make_page_xml(
        "Marks",
        "one&lt;!-- a\n--&gt;two&lt;ref name=a/&gt;six&lt;ref&gt;x&lt;/ref&gt; &lt;!-- open",
    ),
    make_page_xml("Blank", " \t\r\n"),
    make_page_xml("No tokens", "!!! ???"),
    make_page_xml("Twice", "again again"),
    "<page><title>Self-closed</title><text /><text>second text element</text></page>",
    "<page><title>Unclosed</title><text>never closed</page>",
    "<page><title>Longer tag</title><textarea>not this</textarea><text>but these words</text></page>",
    "<page><title>Cut off</title>"
    + make_page_xml("First", "first page words")
    + make_page_xml("Second", "second page words"),
    "<page><title>Spanning</title><text>starts here",
    None,
    "goes on here",
    "ends here</text></page> <page><title>Again</title><text>opens",
    "closes</text></page></page>",
    "<page><title>Never closed</title><text>lost words</text>",
]
_LEMMA_FORMS = [
    ("words", "word"),
    ("words", "Word"),
    ("word", "verb"),
    (None, "x"),
    ("again", None),
]

# Edge-case rows by table name, each given as column overrides for the table's first row.
TABLES = {
    **{
        name: [
            {"line_id": 10**6 + i, "file_name": "odd", "line": line}
            for i, line in enumerate([*lines, "", None])
        ]
        for name, lines in _LINES.items()
    },
    "record_pairs": _PAIRS,
    "plays": _PLAYS,
    "cover_plots": [
        {"plot_id": -i, **overrides} for i, overrides in enumerate(_PLOTS, 1)
    ],
    "net_connections": [
        {"conn_id": -i, **overrides} for i, overrides in enumerate(_CONNECTIONS, 1)
    ],
    "wiki_dump": [
        {"record_id": 50_000 * i - 10**7, "file_name": "odd.xml", "page_xml": xml}
        for i, xml in enumerate(_XML_FRAGMENTS)
    ],
    "stop_words": [{"word": "école"}, {"word": "here"}],
    "lemma_forms": [{"form": form, "lemma": lemma} for form, lemma in _LEMMA_FORMS],
    "wiki_articles": [],
    "word_readings": [],
    "tag_transitions": [],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, row_overrides in TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        [base_row] = table.slice(0, 1).to_pylist()
        edge_cases = pa.Table.from_pylist(
            [{**base_row, **overrides} for overrides in row_overrides], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
