"""Compare every report that has a reference SQL query with that query's result."""

import pytest

from quillprint.queries import sql
from quillprint.queries.catalogue import REPORTS
from tests.expected import assert_same_table, expected

REPORTS_WITH_SQL = [name for name in REPORTS if sql.has_statement(name)]
# Together, these reports cover every rule for handling edge-case input.
EDGE_CASE_REPORTS = """
    audit_model_files audit_roster_files classify_tokens document_features entity_spans
    features_from_annotations ingest_post_lines ingest_profile_lines monthly_feature_snapshots
    read_roster_files refresh_features search_posts segment_sentences train_model
""".split()
# Together, these reports cover every code path for tables that are too large to broadcast.
NO_BROADCAST_REPORTS = """
    class_distances classify_embeddings evaluate_stored_models feature_ablation
    full_history_features merge_posts reply_threads search_posts
""".split()


def check(run_report, archive_dir, name):
    expected_table = expected(archive_dir, name)
    assert len(expected_table)
    assert_same_table(run_report(archive_dir), expected_table)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql(run_report, archive, name):
    check(run_report, archive, name)


@pytest.mark.parametrize("name", EDGE_CASE_REPORTS)
def test_report_matches_sql_on_edge_cases(run_report, awkward_archive, name):
    check(run_report, awkward_archive, name)


@pytest.mark.parametrize("name", NO_BROADCAST_REPORTS)
def test_report_matches_sql_without_broadcasts(
    run_report, awkward_archive, nothing_is_small, name
):
    check(run_report, awkward_archive, name)
