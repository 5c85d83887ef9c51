"""Keyed JSON roster files: ``{"7": {"mbti": "INTJ", "user_id": 3000000001}, ...}``.

The outer keys are arbitrary, ids may be quoted, and the label is optional. A roster is either a
directory of such files, each parsed by one task, or a single file of any size split across tasks.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quillprint.errors import InputError
from quillprint.functions import let, named_columns
from quillprint.functions.strict_json import (
    as_integer,
    as_string,
    is_single_json_object,
    parse_strict,
)
from quillprint.session import create_local_table, materialize_with_metrics
from quillprint.sources.files import (
    read_files,
    materialize_and_log_rejections,
    unpack_files,
)
from quillprint.sources.filesystem import FileSystem
from quillprint.sources.keyed_json import read_members
from quillprint.sources.outputs import write_tables

log = logging.getLogger(__name__)

ENDING = ".json"
FAULTS = ("bad_extension", "bad_format", "bad_id")
ENTRIES_PER_FILE = 100_000
LARGE_FILE_BYTES = 32 * 2**20


def parse_roster_files(files_df: DataFrame) -> DataFrame:
    """Add ``status`` and the ``entries`` array to rows with ``file_name`` and ``content``.

    The status is ``bad_extension``, ``bad_format``, ``bad_id`` or ``ok``. One invalid entry rejects
    the whole file and sets its ``entries`` to null. Only rejected files keep their ``content``.
    """
    entry_expr = _entry_struct_expr("pair.rank.key", "pair.body")
    entries_expr = f"transform({_last_per_key_expr(_entry_pairs_expr('content'))}, pair -> {entry_expr})"
    status_expr = f"""CASE
        WHEN NOT endswith(file_name, '{ENDING}') THEN 'bad_extension'
        WHEN entries IS NULL OR exists(entries, entry -> NOT entry.is_object) THEN 'bad_format'
        WHEN exists(entries, entry -> entry.user_id IS NULL) THEN 'bad_id'
        ELSE 'ok' END"""
    return (
        files_df.withColumn("entries", expr(entries_expr))
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "* EXCEPT (entries, content)",
            "if(status = 'ok', entries, NULL) AS entries",
            "if(status = 'ok', NULL, content) AS content",
        )
    )


def explode_roster_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry of the accepted files, with ``entry_key``, ``user_id`` and ``mbti``."""
    # With a plain inline, Spark would first filter for non-empty entries and parse each file twice.
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (status, content, entries)", "inline_outer(entries)"
    )
    return exploded_df.filter("entry_key IS NOT NULL").drop("is_object")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their ``status`` and ``content``."""
    return parsed_df.filter("status != 'ok'").drop("entries")


def validate_roster_files(
    files_df: DataFrame, quarantine: str | None = None
) -> DataFrame:
    """Parse the files once, log rejection counts, and write rejected files to ``quarantine`` if set."""
    parsed_df = materialize_and_log_rejections(
        parse_roster_files(files_df), "roster", FAULTS
    )
    if quarantine:
        write_tables(quarantine, rejected=get_rejected_files(parsed_df))
    return parsed_df


def read_roster(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read the ``(user_id, mbti)`` entries of the accepted files at ``path``."""
    fs = FileSystem(spark, path)
    if not fs.is_file(path) or fs.size(path) <= LARGE_FILE_BYTES:
        parsed_df = validate_roster_files(read_files(spark, path), quarantine)
        return explode_roster_entries(parsed_df).select("user_id", "mbti")
    status, entries_df = scan_roster_file(spark, path)
    rejected_rows = (
        [] if status == "ok" else [{"file_name": path.split("/")[-1], "status": status}]
    )
    if rejected_rows:
        log.warning("Rejected the roster file %s as %s.", path, status)
    if quarantine:
        rejected_df = create_local_table(
            spark, rejected_rows, "file_name string, status string"
        )
        write_tables(quarantine, rejected=rejected_df)
    return entries_df.select("user_id", "mbti")


def scan_roster_file(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the status and entries of a single file of any size; a rejected file has no entries.

    The status and entries match those of ``parse_roster_files``. An entry's ``place`` is the offset
    of the first occurrence of its key.
    """
    pair_expr = f"get({_entry_pairs_expr('content')}, 0) AS pair"
    entries_df, metrics = materialize_with_metrics(
        read_members(spark, path)
        .selectExpr("offset", "concat('{', member, '}') AS content")
        .selectExpr("offset", pair_expr)
        .selectExpr(
            "offset", f"{_entry_struct_expr('pair.key', 'pair.value')} AS entry"
        )
        .groupBy("entry.entry_key")
        .agg(*named_columns(place="min(offset)", entry="max_by(entry, offset)"))
        .select("place", "entry.*"),
        bad_format="count_if(NOT is_object)",
        bad_id="count_if(user_id IS NULL)",
    )
    metrics["bad_extension"] = not path.endswith(ENDING)
    status = next((reason for reason in FAULTS if metrics[reason]), "ok")
    return status, entries_df.filter(lit(status == "ok")).drop("is_object")


def read_roster_strict(spark: SparkSession, path: str) -> DataFrame:
    """Return the entries from ``scan_roster_file``, raising ``InputError`` if the file is rejected."""
    status, entries_df = scan_roster_file(spark, path)
    if status != "ok":
        raise InputError(f"The roster {path} is rejected as {status}.")
    return entries_df


def write_rosters(
    authors: DataFrame, name_col: str, sizes: dict[str, int], output_dir: str
) -> None:
    """Write distinct authors to one roster ``<output_dir>/<name>.json`` per value of ``name_col``.

    ``sizes`` maps each roster to its author count, which determines the number of part files.
    """
    num_shards = max(1, math.ceil(max(sizes.values()) / ENTRIES_PER_FILE))
    pairs_expr = (
        "sort_array(collect_list(struct(string(user_id), struct(mbti, user_id))))"
    )
    path_cols = named_columns(
        folder_name=f"concat({name_col}, '{ENDING}')",
        file_name=f"format_string('part-%05d{ENDING}', pmod(xxhash64(user_id), {num_shards}))",
    )
    files_df = authors.groupBy(*path_cols).agg(
        *named_columns(content=f"to_json(map_from_entries({pairs_expr}))")
    )
    unpack_files(files_df, output_dir)
    for name in (name for name, size in sizes.items() if not size):
        path = f"{output_dir}/{name}{ENDING}/part-00000{ENDING}"
        FileSystem(authors.sparkSession, output_dir).write_text(path, ["{}"])


def _entry_struct_expr(key: str, body: str) -> str:
    digits_expr = rf"regexp_extract({as_string(f'{body}.user_id')}, r'^[0-9]+\z', 0)"
    return f"""named_struct(
        'entry_key', {key},
        'is_object', {body} IS NOT NULL,
        'user_id', coalesce({as_integer(f"{body}.user_id")}, try_cast({digits_expr} AS bigint)),
        'mbti', {body}.mbti)"""


def _entry_pairs_expr(content: str) -> str:
    """Build SQL for a file's key-value pairs, including duplicate keys; non-object values are null."""
    entry_schema = "struct<user_id: variant, mbti: string>"
    strict_map = parse_strict(content, f"map<string, {entry_schema}>")
    # The fallback reads each value as text, where a JSON string can look like an object. To tell
    # them apart, check a copy of the content in which every string is prefixed with a letter.
    prefixed_content = (
        rf"""regexp_replace({content}, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""
    )
    raw_map, prefixed_map = (
        f"from_json({text}, 'map<string, string>')"
        for text in (content, prefixed_content)
    )
    fallback_pairs = f"""zip_with(map_entries({raw_map}), map_values({prefixed_map}), (raw, look) ->
        named_struct(
            'key', raw.key,
            'value', if(startswith(look, '{{'), from_json(raw.value, '{entry_schema}'), NULL)))"""
    pairs_expr = f"coalesce(map_entries({strict_map}), {fallback_pairs})"
    return f"if({is_single_json_object(content)}, {pairs_expr}, NULL)"


def _last_per_key_expr(entry_pairs: str) -> str:
    """Build SQL that keeps the last entry per key by sorting on key, then descending position."""
    sorted_pairs = f"""array_sort(
        transform({entry_pairs}, (pair, idx) ->
            named_struct('rank', struct(pair.key, -idx), 'body', pair.value)),
        (a, b) -> CASE WHEN a.rank < b.rank THEN -1 WHEN a.rank > b.rank THEN 1 ELSE 0 END)"""
    is_first_in_group = "idx = 0 OR pair.rank.key != pairs[idx - 1].rank.key"
    return let(
        "pairs", sorted_pairs, f"filter(pairs, (pair, idx) -> {is_first_in_group})"
    )
