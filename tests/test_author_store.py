"""Test the author-bucketed store against an in-memory reference of each post's latest fetch."""

import json
import random

import pytest

from quillprint import Archive, Corpus, InputError, Timeline, cli
from quillprint.columns import AUTHOR_COLUMNS
from quillprint.operators.records import flatten_posts, flatten_profiles
from quillprint.plans import fetching
from quillprint.plans.refresh import Refresh
from quillprint.sources import author_store
from quillprint.sources.author_store import AuthorStore
from quillprint.sources.deliveries import LINE_KEY
from quillprint.sources.filesystem import FileSystem
from quillprint.sources.outputs import read_tables
from quillprint.sources.tables import KeyedTable
from tests.builders import (
    post,
    profile,
    roster_json,
    collect_sorted_rows,
    setting,
    table,
    write_archive,
)
from tests.metrics import (
    count_scanned_files,
    count_scanned_rows,
    max_shuffled_rows_by_column,
)

PROLIFIC_AUTHOR_ID = 7
AUTHOR_IDS = [None, -(2**63), 2**63 - 1, *range(12)]


def make_flat_posts(fetches, are_lines=True):
    """Build flattened posts from ``(post_id, time, line_id, author)`` tuples.

    ``fav_count`` is set to the line ID so that tests can distinguish fetches of the same post.
    """
    raw_posts = [
        post(p, a, fetched=t, favorite_count=n, repost=n % 5 == 0)
        for p, t, n, a in fetches
    ]
    posts = flatten_posts(table(raw_posts, "posts"))
    return posts.selectExpr("*", "fav_count AS line_id") if are_lines else posts


def ids(*authors):
    return table([(author,) for author in authors], "user_id bigint")


def expected_latest_posts(fetches):
    return {
        post_id: (author, line_id) for post_id, _, line_id, author in sorted(fetches)
    }


def timelines(fetches, authors, timeline):
    rows = []
    for author in set(authors) - {None}:
        author_posts = sorted(
            (p, n)
            for p, (a, n) in expected_latest_posts(fetches).items()
            if a == author
        )
        recent_posts = [
            (p, n) for p, n in reversed(author_posts) if p <= timeline.cutoff
        ][: timeline.limit]
        rows += [(author, post_id, n) for post_id, n in recent_posts if n % 5]
    return sorted(rows)


@pytest.fixture(scope="module")
def history():
    """Return archived fetches and delivery lines that often tie on fetch time or change the author."""
    rng = random.Random(3)

    def pick_author():
        return PROLIFIC_AUTHOR_ID if rng.random() < 0.6 else rng.choice(AUTHOR_IDS)

    archived = [(post_id, 1, -1 - post_id, pick_author()) for post_id in range(200)]
    lines = [
        (rng.randrange(120, 230), rng.randrange(3), n, pick_author())
        for n in range(240)
    ]
    return archived, lines


@pytest.mark.parametrize("crowded_posts", [author_store.CROWDED_POSTS, 60])
def test_merged_deliveries_match_brute_force(
    spark, tmp_path, monkeypatch, history, crowded_posts
):
    monkeypatch.setattr(author_store, "CROWDED_POSTS", crowded_posts)
    archived, lines = history
    store = AuthorStore(spark, str(tmp_path / "a store"))
    all_fetches = archived + lines
    store.load(make_flat_posts(archived, are_lines=False), buckets=8)
    batches = [lines[n::3] for n in random.Random(crowded_posts).sample(range(3), 3)]
    assert all([store.merge(make_flat_posts(batch)) for batch in batches])
    assert store.merge(make_flat_posts(lines)) == 0

    def assert_matches_reference(reader):
        stored = collect_sorted_rows(reader.read(), "post_id", "user_id", "fav_count")
        assert stored == [
            (post_id, *latest)
            for post_id, latest in expected_latest_posts(all_fetches).items()
        ]
        for timeline in (Timeline(4, 215), Timeline(None, 150)):
            fetched_df = reader.timelines(ids(*AUTHOR_IDS[:11], 3, 99), timeline)
            expected = timelines(all_fetches, AUTHOR_IDS[:11], timeline)
            assert (
                collect_sorted_rows(fetched_df, "user_id", "post_id", "fav_count")
                == expected
            )

    assert_matches_reference(AuthorStore(spark, store.path))
    store.compact()
    assert_matches_reference(store)
    assert not spark.catalog.listTables()


def test_post_can_be_reassigned_back_to_original_author(spark, tmp_path):
    store = AuthorStore(spark, str(tmp_path))
    store.load(make_flat_posts([], are_lines=False), buckets=4)
    for fetch_time, author in enumerate([1, 2, None, 1]):
        store.merge(make_flat_posts([(50, fetch_time, 1, author)]))
        actual = collect_sorted_rows(store.timelines(ids(1, 2), Timeline()), "user_id")
        assert actual == ([(author,)] if author else [])
    assert store.timelines(ids(), Timeline()).count() == 0


def test_failed_merge_leaves_store_unchanged_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    store = AuthorStore(spark, str(tmp_path))
    lines = make_flat_posts([(1, 5, 1, 20), (2, 5, 2, 20)])
    with pytest.raises(InputError):
        store.read()
    store.load(make_flat_posts([(1, 0, 1, 10)], are_lines=False), buckets=4)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "write_text", lambda *_: 1 / 0)
        store.merge(lines)
    assert collect_sorted_rows(store.read(), "post_id", "user_id") == [(1, 10)]
    store.merge(lines)
    reopened_store = AuthorStore(spark.newSession(), store.path)
    assert collect_sorted_rows(reopened_store.read(), "post_id", "user_id") == [
        (1, 20),
        (2, 20),
    ]


@pytest.fixture(scope="module")
def stored_crowd(spark, tmp_path_factory):
    """Return a skewed corpus backed by a two-layer store, and its archive-backed equivalent.

    600 authors have ten posts each, and one more author has a third of all posts.
    """
    root = tmp_path_factory.mktemp("crowd")
    posts = [
        post(n, n % 600 if n < 6000 else 600, f"Wort {'e' * (n % 7)}")
        for n in range(9000)
    ]
    archive = Archive(
        spark, write_archive(root, posts=posts, profiles=map(profile, range(601)))
    )
    store = AuthorStore(spark, f"{root}/store")
    lines = make_flat_posts([(8999, 1, 1, 3), (4, 1, 2, 600)])
    store.load(flatten_posts(archive.table("posts")))
    store.merge(lines)
    archive_corpus = Corpus.from_archive(archive)
    return (
        Corpus.from_archive(archive, store_path=store.path),
        archive_corpus.with_deliveries(lines, archive_corpus.profile_fetches.limit(0)),
    )


def test_fetch_prunes_buckets_and_avoids_shuffle(stored_crowd):
    store = stored_crowd[0].store
    posts = store.timelines(ids(3, 11), Timeline())
    assert (
        count_scanned_files(store.read()) >= 32 and 2 <= count_scanned_files(posts) <= 5
    )
    assert not max_shuffled_rows_by_column(posts)


@pytest.mark.parametrize("is_large", [False, True])
def test_extraction_from_store_does_not_shuffle_posts(request, stored_crowd, is_large):
    authors = ids(*range(0, 601, 3))
    expected = collect_sorted_rows(stored_crowd[1].features(authors))
    if is_large:
        request.getfixturevalue("nothing_is_small")
        assert "post_id" not in max_shuffled_rows_by_column(
            stored_crowd[0].retained_posts(authors)
        )
    else:
        shuffled_rows = max_shuffled_rows_by_column(stored_crowd[0].features(authors))
        assert not {"post_id", "text", "lemma"} & set(shuffled_rows)
    (cohort,) = stored_crowd[0].extract(listed=authors)
    assert collect_sorted_rows(cohort.usable) == expected


def test_skewed_bucket_is_trimmed_before_shuffle(spark, stored_crowd, monkeypatch):
    monkeypatch.setattr(author_store, "CROWDED_POSTS", 1000)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        features = stored_crowd[0].features(ids(600, 3))
        shuffled_rows = max_shuffled_rows_by_column(features)
    assert 0 < shuffled_rows["text"] < 1000 and "lemma" not in shuffled_rows
    assert collect_sorted_rows(features) == collect_sorted_rows(
        stored_crowd[1].features(ids(600, 3))
    )


def test_refresh_restarted_after_merge_still_updates_previous_author(spark, tmp_path):
    posts = [post(n, n) for n in (1, 2, 3)]
    archive = Archive(
        spark, write_archive(tmp_path, posts=posts, profiles=map(profile, (1, 2, 3)))
    )
    store = AuthorStore(spark, f"{tmp_path}/store")
    features_path = f"{tmp_path}/features"
    store.load(flatten_posts(archive.table("posts")), buckets=4)
    corpus = Corpus.from_archive(archive, store_path=store.path)
    lines = make_flat_posts([(1, 1, 8, 2)])
    feature_table = KeyedTable(spark, features_path, ["user_id"])
    feature_table.replace(corpus.features().select(*AUTHOR_COLUMNS))
    store.merge(lines)

    restarted_corpus = Corpus.from_archive(archive, store_path=store.path)
    deliveries = lines.union(
        make_flat_posts([(4, 1, 1, 2)])
    ), corpus.profile_fetches.limit(0)
    changes = Refresh(restarted_corpus, ids(1, 2, 3), *deliveries).update_features(
        feature_table
    )
    assert collect_sorted_rows(changes, "user_id", "outcome") == [
        (1, "deleted"),
        (2, "updated"),
    ]
    assert collect_sorted_rows(feature_table.read(), "user_id", "favs") == [
        (2, 3),
        (3, 0),
    ]
    assert store.read().count() == 4


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Return a corpus whose store has 2,000 posts and 400 author profiles, each indexed in four files."""
    root = tmp_path_factory.mktemp("filled")
    posts = [post(n, n % 400) for n in range(2000)]
    archive = Archive(
        spark, write_archive(root, posts=posts, profiles=map(profile, range(400)))
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        fetching.bootstrap_store(AuthorStore(spark, f"{root}/store"), archive)
    return Corpus.from_archive(archive, store_path=f"{root}/store")


def test_version_lookup_avoids_full_scan(filled, monkeypatch):
    post_ids = table([(1998,), (1999,), (2000,), (None,)], "post_id bigint")
    expected = [(1998, 398), (1999, 399)]
    assert (
        collect_sorted_rows(filled.store.versions(post_ids), "post_id", "user_id")
        == expected
    )
    assert count_scanned_rows(filled.store.versions(post_ids)) < 700
    monkeypatch.setattr(
        AuthorStore, "_list_of", lambda store, layer: f"{store.path}/unlisted"
    )
    assert (
        collect_sorted_rows(filled.store.versions(post_ids), "post_id", "user_id")
        == expected
    )


def test_profile_lookup_avoids_full_scan_and_reflects_refresh(spark, filled, tmp_path):
    authors = ids(5, 6)
    feature_table = KeyedTable(spark, str(tmp_path), ["user_id"])
    assert count_scanned_rows(filled.store.profiles.look_up(authors)) < 150
    feature_table.replace(filled.features(authors).select(*AUTHOR_COLUMNS))
    lookups = [
        profile(5, fetched=1, protected=True),
        profile(6, fetched=-1, protected=True),
    ]
    profile_updates = flatten_profiles(table(lookups, "profiles"))
    changes = Refresh(
        filled, authors, make_flat_posts([]), profile_updates
    ).update_features(feature_table)
    assert collect_sorted_rows(changes, "user_id", "outcome") == [(5, "deleted")]
    fetched_df = fetching.fetch_timelines(spark, filled.store.path, authors, limit=1)
    assert collect_sorted_rows(fetched_df, "user_id", "post_id") == [(6, 1606)]


def test_cli_store_and_fetch_commands(spark, tmp_path):
    posts = [post(1, 1), post(2, 1), post(3, 2)]
    profiles = [profile(1), profile(2, protected=True)]
    archive = write_archive(tmp_path, posts=posts, profiles=profiles)
    store = f"{tmp_path}/store"
    (tmp_path / "new.jsonl").write_text(
        json.dumps({"id": 3, "user": {"id": 1}}) + "\nbroken\n"
    )
    (tmp_path / "roster.json").write_text(roster_json((1, None), (2, None)))
    roster = f"{tmp_path}/roster.json"
    output = f"{tmp_path}/out"
    assert (
        cli.main(["store", archive, store, "--delivery", f"{tmp_path}/new.jsonl"]) == 0
    )
    assert cli.main(["fetch", archive, store, roster, output, "--limit", "2"]) == 0
    assert collect_sorted_rows(
        read_tables(spark, output)["posts"], "post_id", "recency"
    ) == [(2, 2), (3, 1)]
    quarantined_df = KeyedTable(spark, f"{store}/unusable-lines", LINE_KEY).read()
    assert collect_sorted_rows(quarantined_df, "line") == [("broken",)]

    (tmp_path / "lookups.jsonl").write_text(json.dumps({"id": 1, "protected": True}))
    assert (
        cli.main(["store", archive, store, "--lookups", f"{tmp_path}/lookups.jsonl"])
        == 0
    )
    assert cli.main(["fetch", archive, store, roster, output]) == 0
    assert read_tables(spark, output)["posts"].count() == 0
