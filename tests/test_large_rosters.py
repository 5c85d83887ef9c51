"""Tests for reading a single roster file in parallel. All malformed input is intentional."""

import csv
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillprint import InputError, cli
from quillprint.sources import filesystem, keyed_json, rosters
from quillprint.sources.outputs import read_tables
from quillprint.sources.predictions import write_numbered_predictions
from tests.builders import (
    model_tsv,
    post,
    profile,
    collect_sorted_rows,
    setting,
    table,
    write_archive,
)
from tests.test_sources import FILES_SCHEMA, ROSTER_STATUS_CASES

SPECIAL_CHAR_STRINGS = st.text('\\"{}[],: ä😀\n', max_size=6)
JSON_VALUES = st.recursive(
    SPECIAL_CHAR_STRINGS | st.integers() | st.none(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_STRINGS, inner, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.builds(
    json.dumps,
    st.dictionaries(SPECIAL_CHAR_STRINGS, JSON_VALUES, max_size=5),
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
).map(str.encode)
MALFORMED_JSON_OBJECTS = [
    "",
    " ",
    "{",
    "}{",
    "[]",
    "{,}",
    "x{}",
    "{}x",
    '{"1": {"user_id": 1}]',
    '{"a',
]


def parse_pairs_or_none(content):
    try:
        parsed = json.loads(content.decode(), object_pairs_hook=tuple)
    except ValueError:
        return None
    return parsed if isinstance(parsed, tuple) else None


def parse_pairs_by_range(content, range_bytes):
    """Return the key-value pairs from the two-pass range parser, or None for a rejected file."""
    file, in_string, depth, members = pa.BufferReader(content), 0, 0, []
    for start in range(0, max(len(content), 1), range_bytes):
        members += dict(
            keyed_json._members(file, start, range_bytes, in_string, depth)
        ).values()
        summary = keyed_json._summarize_chunk(file, start, range_bytes)
        depth += summary["rises"][in_string]
        in_string = (in_string + summary["quotes"]) % 2
    parsed = [member and parse_pairs_or_none(b"{%b}" % member) for member in members]
    return None if None in parsed else tuple(pair for (pair,) in parsed)


@settings(max_examples=300, deadline=None, database=None)
@given(JSON_OBJECTS, st.integers(1, 40), st.data())
def test_byte_range_parsing_matches_whole_file_parsing(content, range_bytes, data):
    offset = data.draw(st.integers(0, len(content)))
    injected = data.draw(
        st.sampled_from([b"", b'"', b"\\", b",", b"{", b"}", b"]", b" "])
    )
    corrupted = (
        content[:offset]
        + injected
        + content[offset + data.draw(st.sampled_from([0, 1, 999])) :]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed_json, "_FIRST_LOOK_AHEAD", 1)
        for text in (content, corrupted):
            assert parse_pairs_by_range(text, range_bytes) == parse_pairs_or_none(text)


def test_scan_statuses_and_entries_match_whole_file_parsing(spark, tmp_path):
    contents = {
        f"{n}.json": text
        for n, text in enumerate([*ROSTER_STATUS_CASES, *MALFORMED_JSON_OBJECTS])
    }
    contents |= {"none.json": "{ }", "loud.JSON": "{}"}
    parsed = rosters.parse_roster_files(table(contents.items(), FILES_SCHEMA)).collect()

    def assert_scan_matches(row):
        (tmp_path / row.file_name).write_text(contents[row.file_name])
        status, entries_df = rosters.scan_roster_file(
            spark, str(tmp_path / row.file_name)
        )
        assert status == row.status, contents[row.file_name]
        expected = [
            (entry.entry_key, entry.user_id, entry.mbti) for entry in row.entries or []
        ]
        assert collect_sorted_rows(entries_df.drop("place")) == expected

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(assert_scan_matches, parsed))


def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_json, "RANGE_BYTES", 5000)
    monkeypatch.setattr(rosters, "LARGE_FILE_BYTES", 5000)
    notes = [
        '}, "7": {"user_id": 7}, \\' * (9000 if n == 1234 else n % 3)
        for n in range(3000)
    ]
    records = [json.dumps({"user_id": n, "note": note}) for n, note in enumerate(notes)]
    content = (
        "{"
        + ",".join(f'"{n % 2000}":{record}' for n, record in enumerate(records))
        + "}"
    )
    path = tmp_path / "a roster.json"
    quarantine_path = f"{tmp_path}/quarantine"
    path.write_text(content)
    partition_ids_df = keyed_json.read_members(spark, str(path)).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(partition_ids_df.collect())) == spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(rosters.read_roster(spark, str(path))) == [
        (n, None) for n in range(1000, 3000)
    ]

    path.write_text(content.replace('"user_id": 2500', '"user_id": 2500.5'))
    assert rosters.read_roster(spark, str(path), quarantine_path).count() == 0
    assert collect_sorted_rows(read_tables(spark, quarantine_path)["rejected"]) == [
        (path.name, "bad_id")
    ]


def read_tsv(path):
    with open(path, newline="") as file:
        return list(csv.reader(file, delimiter="\t"))


@pytest.mark.parametrize(
    "capability", [filesystem._CAN_CONCATENATE, "no.file.system.has.this"]
)
def test_part_files_are_concatenated_in_order(spark, tmp_path, monkeypatch, capability):
    monkeypatch.setattr(filesystem, "_CAN_CONCATENATE", capability)
    predictions_df = (
        spark.range(5000).repartition(3).selectExpr("-id AS user_id", "id AS row_index")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_numbered_predictions(predictions_df, f"{tmp_path}/p.tsv")
    header, *lines = read_tsv(tmp_path / "p.tsv")
    assert header == ["", "user_id"] and lines == [
        [str(n), str(-n)] for n in range(5000)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["p.tsv"]
    with pytest.raises(InputError, match="folder"):
        write_numbered_predictions(predictions_df, str(tmp_path))


def test_predict_one_file_writes_single_tsv_with_row_index(spark, tmp_path, capsys):
    posts = [post(n, n, favorite_count=n) for n in (1, 2, 90)]
    archive = write_archive(
        tmp_path / "archive", posts=posts, profiles=map(profile, (1, 2, 3, 90))
    )
    roster_path, model_path, output_path = (
        tmp_path / name for name in ("r.json", "m.tsv", "p.tsv")
    )
    model_path.write_text(model_tsv([("LOW", {}), ("HIGH", {"favs": 100})]))
    roster_rows = [(90, "old"), (3, "INTJ"), (1, None), (2, 'a\t"b'), (90, "ENFP ")]
    entries = [
        f'"{user}": {json.dumps({"user_id": user, "mbti": mbti})}'
        for user, mbti in roster_rows
    ]
    command = [
        "predict",
        archive,
        str(roster_path),
        str(model_path),
        str(output_path),
        "--one-file",
    ]

    roster_path.write_text("{" + ", ".join(entries))
    assert cli.main(command) == 2
    assert "bad_format" in capsys.readouterr().err and not output_path.exists()

    roster_path.write_text("{" + ", ".join(entries) + "}")
    output_path.write_text("an earlier result\n" * 100)
    assert cli.main(command) == 0
    assert [row[:4] for row in read_tsv(output_path)] == [
        ["", "user_id", "prediction", "gold"],
        ["0", "90", "HIGH", "ENFP "],
        ["1", "1", "LOW", ""],
        ["2", "2", "LOW", 'a\t"b'],
    ]
