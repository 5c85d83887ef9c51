"""Shared pytest fixtures: the Spark session, test archives and report runner."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from quillprint.operators import entities, nearest, search, skew
from quillprint.queries.catalogue import REPORTS
from quillprint.session import build_session
from tests.awkward import write_edge_case_archive
from tests.builders import append_parquet_file, setting


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which every report is checked, or 'awkward'",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests run many small queries, which are fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.maxPlanStringLength": "100000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample archives.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def archive(request, data_dir):
    name = request.config.getoption("--archive")
    return (
        request.getfixturevalue("awkward_archive")
        if name == "awkward"
        else str(data_dir / name)
    )


@pytest.fixture(scope="session")
def well_annotated(archive, data_dir, tmp_path_factory):
    """Return the archive with its tagged posts replaced by those from sf0.1 (10x the default)."""
    folder = tmp_path_factory.mktemp("well-annotated")
    for path in Path(archive).iterdir():
        is_tagged_posts = path.name == "tagged_posts.parquet"
        (folder / path.name).symlink_to(
            data_dir / "sf0.1" / path.name if is_tagged_posts else path
        )
    return str(folder)


@pytest.fixture(scope="session")
def falsified(archive, tmp_path_factory):
    """Return the archive with gold labels flipped and test annotations deliberately corrupted."""
    folder = tmp_path_factory.mktemp("falsified")
    roster = pq.read_table(f"{archive}/roster.parquet").to_pylist()
    posts = pq.read_table(f"{archive}/tagged_posts.parquet").to_pylist()
    for entry in roster:
        if entry["roster_name"] == "gold" and entry["mbti"]:
            entry["mbti"] = entry["mbti"].translate(
                str.maketrans("EINSFTJP", "IESNTFPJ")
            )
    for post in (post for post in posts if post["subset_name"] == "test"):
        for token in post["tokens"] or ():
            token.update(lemma="false", pos="ADJ", ent="B", sent_start=True)
    append_parquet_file(folder, "roster", roster)
    append_parquet_file(folder, "tagged_posts", posts)
    for path in Path(archive).iterdir():
        if not (folder / path.name).exists():
            (folder / path.name).symlink_to(path)
    return str(folder)


@pytest.fixture(scope="session")
def finished_reports():
    return {}


@pytest.fixture
def run_report(request, spark, finished_reports):
    """Return a function that runs the current test's report and returns it as an Arrow table.

    The report name comes from the test's ``name`` parameter or, if it is not parametrized, from
    its name, ``test_<report>``. Small reports leave most cores idle, so the first call also runs
    and caches the reports of sibling tests concurrently.
    """

    def get_group_and_report(test):
        if hasattr(test, "callspec"):
            return test.function, test.callspec.params["name"]
        return test.module, test.name.removeprefix("test_")

    def run(folder):
        current_group, current_report = get_group_and_report(request.node)
        no_broadcast = "nothing_is_small" in request.fixturenames
        tests = [
            get_group_and_report(t)
            for t in request.session.items
            if "run_report" in t.fixturenames
        ]
        with ThreadPoolExecutor(6) as pool:
            for group, name in tests:
                if (
                    group is current_group
                    and (name, folder, no_broadcast) not in finished_reports
                ):
                    finished_reports[name, folder, no_broadcast] = pool.submit(
                        lambda report: report(spark, folder).toArrow(), REPORTS[name]
                    )
        return finished_reports[current_report, folder, no_broadcast].result()

    return run


@pytest.fixture
def rows(run_report, archive):
    """Run the current test's report on the selected archive and return its sorted rows."""
    table = run_report(archive)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [Row(**row) for row in sorted_table.to_pylist()]


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force every operator to use its code path for tables that are too large to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(entities, "INLINE_PHRASES", 1)
    monkeypatch.setattr(search, "INLINE_TERMS", 1)
    monkeypatch.setattr(nearest, "BLOCK_SIZE", 3)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
