"""Tests for file formats and stored tables. All malformed input is intentional."""

from pathlib import Path

import pytest

from quillprint import InputError
from quillprint.sources import models, predictions, rosters, tables
from quillprint.sources.deliveries import (
    parse_post_lines,
    parse_profile_lines,
    read_lines,
)
from quillprint.sources.files import read_files, unpack_files, with_original_names
from quillprint.sources.outputs import read_tables, write_tables
from quillprint.sources.tables import KeyedTable
from tests.builders import (
    line,
    model_tsv,
    roster_json,
    collect_sorted_rows,
    setting,
    table,
)

XY_FEATURES = ("x", "y")
FILES_SCHEMA = "file_name string, content string"
FAILING_EXPR = "if(k > 0, raise_error('stopped'), v) AS v"

ROSTER_STATUS_CASES = {
    ' {"7": {"user_id": -9223372036854775808, "x": [{}]}}\n': "ok",
    '{"7": {"user_id": "9223372036854775807", "mbti": null}}': "ok",
    '{"7": {}, "7": {"user_id": 1}}': "ok",
    '{"7": {"user_id": 1, "note": 1, "note": 2}}': "ok",
    '{"7": {"user_id": 1}, "7": {}}': "bad_id",
    '{"7": {"user_id": 9223372036854775808}}': "bad_id",
    '{"7": {"user_id": "-1"}}': "bad_id",
    '{"7": {"user_id": "1\\n"}}': "bad_id",
    '{"7": {"user_id": 1e3}}': "bad_id",
    '{"7": {"user_id": true}}': "bad_id",
    '{"7": "{\\"user_id\\": 1}"}': "bad_format",
    '{"7": null, "8": {}}': "bad_format",
    '{"7": {"user_id": 1},}': "bad_format",
    '{"7": {"user_id": 1, "x": NaN}}': "bad_format",
    "{'7': {'user_id': 1}}": "bad_format",
    '{"7": {"user_id": 1}}]}': "bad_format",
    "{},{}": "bad_format",
    '{"0":{"user_id":1}}],"x":[1': "bad_format",
    '{"0":{"user_id":1}},"guessed"]': "bad_format",
    '{"0":{"user_id":1,"x":{"a":1,"a":2}},"1":5,"1":{"user_id":2}}': "ok",
    '{"0":"\\\\","0":{"user_id":"2","mbti":"\\""}}': "ok",
    '{"0":[],"0":{"user_id":1.0}}': "bad_id",
    '{"0":{"user_id":{"a":1,"a":2}}}': "bad_id",
    '""': "bad_format",
}
MODEL_STATUS_CASES = {
    "i\tx\tmbti\ty\r\n\r\n\t+1.\tA\t-.5E-2": "ok",
    "\tmbti\tx\n0\tA\t1\n": "bad_header",
    "\tmbti\tx\ty\ty\n": "bad_header",
    "\n\n": "bad_header",
    "\tmbti\tx\ty\n": "no_rows",
    "\tmbti\tx\ty\n0\tA\t1\n": "bad_value",
    "\tmbti\tx\ty\n0\tA\t1\t2\t\n": "bad_value",
    model_tsv([("", {})], XY_FEATURES): "bad_value",
    **{
        model_tsv([("A", {"x": cell})], XY_FEATURES): "bad_value"
        for cell in ("", "NaN", "1,5", " 1", "1d", "9e999")
    },
    model_tsv([("A", {}), ("A", {"x": 1})], XY_FEATURES): "repeated_label",
}


def pairs(*rows):
    return table(rows, "k bigint, v string")


def test_roster_statuses(spark):
    files = table(
        [(f"{content}.json", content) for content in ROSTER_STATUS_CASES], FILES_SCHEMA
    )
    statuses = collect_sorted_rows(
        rosters.parse_roster_files(files), "file_name", "status"
    )
    assert {
        name.removesuffix(".json"): status for name, status in statuses
    } == ROSTER_STATUS_CASES


def test_model_statuses(spark):
    files = table(
        [(f"{content}.tsv", content) for content in MODEL_STATUS_CASES], FILES_SCHEMA
    )
    statuses = collect_sorted_rows(
        models.parse_model_files(files, XY_FEATURES), "file_name", "status"
    )
    assert {
        name.removesuffix(".tsv"): status for name, status in statuses
    } == MODEL_STATUS_CASES


def test_rejected_and_empty_roster_files_are_reported(spark, tmp_path, caplog):
    folder = tmp_path / "a b"
    folder.mkdir()
    contents = {
        "good ü.json": roster_json((2**62 + 1, "INTJ ")),
        "empty+.json": "",
        "x.txt": "{}",
    }
    for name, content in contents.items():
        (folder / name).write_text(content)
    quarantine_path = str(tmp_path / "quarantine")
    assert collect_sorted_rows(
        rosters.read_roster(spark, str(folder), quarantine_path)
    ) == [(2**62 + 1, "INTJ ")]
    assert collect_sorted_rows(
        read_tables(spark, quarantine_path)["rejected"], "file_name", "status"
    ) == [
        ("empty+.json", "bad_format"),
        ("x.txt", "bad_extension"),
    ]
    assert "Rejected 1 roster file(s) as bad_extension" in caplog.text
    with pytest.raises(InputError, match="no file"):
        rosters.read_roster(spark, str(tmp_path / "missing.json"))


def test_written_rosters_are_sharded_and_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rosters, "ENTRIES_PER_FILE", 10)
    entries = sorted((-(2**63) + n, ['"\n', "", "😀 "][n % 3]) for n in range(40))
    authors = table(entries, "user_id bigint, mbti string").selectExpr(
        "*", "'all' AS part"
    )
    rosters.write_rosters(authors, "part", {"all": 40, "none": 0}, str(tmp_path))
    assert len(list(tmp_path.glob("all.json/*.json"))) == 4
    assert (
        collect_sorted_rows(rosters.read_roster(spark, f"{tmp_path}/all.json"))
        == entries
    )
    assert (
        collect_sorted_rows(rosters.read_roster(spark, f"{tmp_path}/none.json")) == []
    )


def test_unpack_files_prevents_path_traversal_and_names_round_trip(spark, tmp_path):
    unsafe_names = (
        "../up",
        "_hidden",
        ".",
        "~a",
        "a:b*",
        "ü %41.gz",
        "я" * 48 + ".json",
        "x" * 300,
    )
    input_files = table(
        [("..", name, name) for name in unsafe_names],
        f"folder_name string, {FILES_SCHEMA}",
    )
    unpack_files(input_files, str(tmp_path / "files"))
    assert [path.name for path in tmp_path.iterdir()] == ["files"]
    assert len(list(tmp_path.glob("files/*/*.json"))) == 1
    files = with_original_names(
        read_files(spark, f"{tmp_path}/files"), input_files.select("file_name")
    )
    assert collect_sorted_rows(files, "file_name", "content") == sorted(
        zip(unsafe_names, unsafe_names)
    )


def test_write_model_overwrites_with_single_sorted_file(spark, tmp_path):
    path = tmp_path / "model.tsv"
    schema = "mbti string, x double, y double"
    edge_case_rows = [("", 0.00001, 1e12), ("INTJ ", -1.0, 0.0), ("a\tb\n", 0.1, 0.2)]
    models.write_model(table(edge_case_rows, schema), str(path))
    previous_model = models.read_model(spark, str(path), XY_FEATURES)
    models.write_model(table([("INTJ", 5, 4), ("ENFP", 1, 2.5)], schema), str(path))
    assert path.read_text() == "\tmbti\tx\ty\n0\tENFP\t1.0\t2.5\n1\tINTJ\t5.0\t4.0\n"
    assert collect_sorted_rows(previous_model) == [
        (index, *row) for index, row in enumerate(edge_case_rows)
    ]
    path.write_text(path.read_text().replace("2.5", "3"))
    assert collect_sorted_rows(models.read_model(spark, str(path), XY_FEATURES))[0] == (
        0,
        "ENFP",
        1,
        3,
    )
    with pytest.raises(InputError, match="bad_header"):
        models.read_model(spark, str(path), ("x", "z"))


def test_label_resembling_encoded_label_round_trips(spark, tmp_path):
    path = f"{tmp_path}/model.tsv"
    for labels in (
        ["", models._encode_label("", set())],
        [models._encode_label("", set()) + "_"],
    ):
        model = table(
            [(label, 1.0, 2.0) for label in labels], "mbti string, x double, y double"
        )
        models.write_model(model, path)
        assert [
            label
            for (label,) in collect_sorted_rows(
                models.read_model(spark, path, XY_FEATURES), "mbti"
            )
        ] == labels


def test_index_column_does_not_affect_label_decoding(spark, tmp_path):
    rows = "0 (label encoded)\tINTJ\t1\t2\n1 (label encoded)\tENTJ\t3\t4\n"
    (tmp_path / "model.tsv").write_text(f"\tmbti\tx\ty\n{rows}")
    model = models.read_model(spark, f"{tmp_path}/model.tsv", XY_FEATURES)
    assert collect_sorted_rows(model) == [(0, "INTJ", 1, 2), (1, "ENTJ", 3, 4)]


def test_predictions_round_trip(spark, tmp_path):
    rows = [(1, " INTJ ", None, 0.00001), (2, "", 'a\t"b"\n', 1e9)]
    rows += [(3, "INTJ\r", "a\r\nb", 0.0), (4, "\\", "#", 0.0), (5, '""', "\0", 0.0)]
    path = str(tmp_path / "predictions.tsv")
    schema = "user_id bigint, prediction string, gold string, error double"
    predictions.write_predictions(table(rows, schema), path)
    assert collect_sorted_rows(predictions.read_predictions(spark, path)) == rows
    headers = {
        part.read_text().partition("\n")[0] for part in Path(path).glob("part-*.tsv")
    }
    assert headers == {"user_id\tprediction\tgold\terror"}


def test_each_line_is_parsed_or_quarantined(spark):
    valid_lines = [
        r'{"id": 9223372036854775807, "text": "😀\n", "favorite_count": "100+"}',
        '{"id": 1, "id": 2, "text": 5, "user": {"id": 7, "x": 1, "x": 2}, "favorite_count": 3}',
    ]
    invalid_lines = [None, '{"id": 1,}', '{"id": 1}{"id": 2}', '[{"id": 1}]']
    invalid_lines += [
        '{"id": 1.0}',
        '{"id": 1, "x": "\t"}',
        '"{\\"id\\": 1}"',
        '{"id": 1, "x": 01}',
    ]
    invalid_lines += [
        '{"id":1}],"closed":true} junk',
        '{"id":2}],"x":[1',
        '{"id":3}] junk',
    ]
    lines = [
        line(line_id, text) for line_id, text in enumerate(valid_lines + invalid_lines)
    ]
    parsed = parse_post_lines(table(lines, "post_lines"))
    assert collect_sorted_rows(
        parsed.records, "post_id", "user_id", "text", "fav_count"
    ) == [
        (2, 7, None, 3),
        (2**63 - 1, None, "😀\n", 0),
    ]
    rejected = collect_sorted_rows(parsed.rejected, "line_id", "line")
    assert rejected == list(enumerate(invalid_lines, start=len(valid_lines)))


def test_line_ids_are_ordered_and_independent_of_partitioning(spark, tmp_path):
    for name, start_id in (("a.jsonl", 0), ("b.jsonl", 500)):
        (tmp_path / name).write_text(
            "".join(f'{{"id": {start_id + n}}}\n' for n in range(500))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        rows = collect_sorted_rows(
            parse_profile_lines(read_lines(spark, str(tmp_path))).records
        )
    line_ids = [row[-1] for row in rows]
    assert len(set(line_ids)) == 1000
    assert line_ids == sorted(line_ids[:500]) + sorted(line_ids[500:])
    assert (
        collect_sorted_rows(
            parse_profile_lines(read_lines(spark, str(tmp_path))).records
        )
        == rows
    )


def test_rerun_replaces_previous_and_partial_output(spark, tmp_path):
    path = f"{tmp_path}/out"
    write_tables(path, rows=pairs((1, "first")), more=pairs((1, "first")))
    with pytest.raises(Exception, match="stopped"):
        write_tables(
            path, rows=pairs((1, "half")), more=pairs((1, "")).selectExpr(FAILING_EXPR)
        )
    assert collect_sorted_rows(read_tables(spark, path)["rows"]) == [(1, "first")]
    write_tables(path, rows=pairs((2, "second")))
    assert collect_sorted_rows(
        spark.read.option("recursiveFileLookup", True).parquet(path)
    ) == [(2, "second")]
    assert collect_sorted_rows(spark.read.parquet(f"{path}.runs/replaced-*/rows")) == [
        (1, "first")
    ]


def test_write_tables_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="no earlier output"):
            write_tables(str(path), rows=pairs((1, "first")))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            pairs((0, ""), (1, "")).repartition(2).selectExpr("k", FAILING_EXPR)
        )
    assert not keyed_table.exists()
    keyed_table.upsert(pairs((0, "a"), (1, "b")))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            pairs((0, "x"), (1, "y")).repartition(2).selectExpr("k", FAILING_EXPR)
        )
    assert collect_sorted_rows(keyed_table.read()) == [(0, "a"), (1, "b")]


def test_table_removes_only_its_own_superseded_runs(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["k"]).replace(pairs((0, "from an earlier job")))
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    for value in "abc":
        keyed_table.replace(pairs((0, value)))
    assert sorted(int(path.name[-1]) for path in tmp_path.iterdir()) == [1, 3, 4]
    assert collect_sorted_rows(keyed_table.read()) == [(0, "c")]


def test_upserts_deletes_and_compaction_match_dict_semantics(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    expected = {key: str(hash(str(key))) for key in range(5000)}
    KeyedTable(spark, str(tmp_path), ["k"]).replace(
        pairs(*expected.items()).coalesce(1)
    )
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    for step in range(8):
        changes = [
            (step, None, True),
            (step + 1, str(step), False),
            (step // 2 - 1, "back", False),
        ]
        keyed_table.upsert(
            table(changes, "k bigint, v string, is_deleted boolean").coalesce(1)
        )
        del expected[step]
        expected |= {key: value for key, value, is_deleted in changes if not is_deleted}
    assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
    runs = sorted(path.name for path in tmp_path.iterdir())
    assert runs[0] == "run-00000001" and len(runs) <= 7
