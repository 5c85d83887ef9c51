"""A small synthetic archive full of edge cases and deliberately malformed data."""

import json
import math
import random

from quillprint.columns import FEATURES
from quillprint.operators.timelines import SNAPSHOT_CUTOFF
from tests.builders import (
    timestamp_at,
    line,
    model_tsv,
    post,
    profile,
    roster_json,
    write_archive,
)

AUTHORS = [-5, 0, 2**31 + 1, 2**63 - 1, *range(1, 57)]
SKEWED_AUTHOR = AUTHORS[2]
LABELS = (
    ["INTJ"] * 5
    + ["ENFP"] * 4
    + ["ISTP", "ESFJ", "infp", "INTJ ", "", "a\tb\n", "😀", "￮"]
)
TEXT_FRAGMENTS = [
    *"Anna mag schöne schön Tage Tag New York von der a-b-c Süd-West O'Neil ${x} \\ ß 東京".split(),
    *"? ! . .. ... ?! … :-) ;) :D :(( 3,5 1/2 12a ² ٣ @du_1 @ #tag 5%".split(),
    "https://a.example/x?y.",
    *("😀", "👩\u200d🔬", "u\u0308ber", "\u00a0", "\u2028", "\u0085"),
    *("\n", "\t", "\x00", '"', "a a a"),
]
PHRASES = [
    *(
        ["Anna"],
        ["Anna"],
        ["New", "York"],
        ["York"],
        ["York", "von", "der"],
        ["a", "a"],
    ),
    *(["Tag", ".", "Anna"], ["O", "'", "Neil"], ["$", "{", "x", "}"], ["\\"], ["😀"]),
    *(["New York"], ["mag", None], ["mag", ""], [], None),
]
LEXICON = [
    *(("mag", "mögen", "VERB"), ("schöne", "schön", "ADJ"), ("Tage", "Tag", "NOUN")),
    *(
        ("von", None, "ADP"),
        ("der", "", None),
        ("3,5", "drei", "ADJ"),
        ("", "leer", "ADJ"),
    ),
]
TERMS = [
    "Anna",
    "anna",
    "Anna",
    " mag ",
    "New York von",
    "",
    None,
    ".*",
    "\\",
    "'",
    "${x}",
    "😀",
]
MALFORMED_LINES = [
    None,
    "",
    " ",
    "[]",
    "7",
    "null",
    '{"id": 1',
    '{"id": "1"}',
    '{"id": 1} x',
    "{}",
]


def write_edge_case_archive(folder, seed=1):
    rng = random.Random(seed)
    posts = _posts(rng)
    roster = _roster(rng)
    return write_archive(
        folder,
        posts=posts,
        profiles=2
        * [
            _random_profile(rng, user_id, hour)
            for user_id in AUTHORS[:-3]
            for hour in (0, user_id % 3 + 1)
        ],
        roster=roster,
        roster_files=_build_roster_files(roster),
        model_files=_build_model_files(rng),
        post_lines=_lines(rng, [_random_post_line(rng, posts) for _ in range(120)]),
        profile_lines=_lines(
            rng, [_random_profile(rng, rng.choice(AUTHORS), 0) for _ in range(40)]
        ),
        tagged_posts=[_random_tagged_post(rng, i) for i in range(60)],
        lexicon=LEXICON,
        gazetteer=list(enumerate(PHRASES)),
        search_terms=[(term,) for term in TERMS],
        documents=enumerate(
            [*(_random_text(rng) for _ in range(30)), "a-" * 20_000 + "1," * 9000]
        ),
        embeddings=[_random_embedding(rng, i) for i in range(60)],
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_text(rng):
    fragments = rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 8, 20]))
    return _maybe_null(
        rng, "".join(fragment + rng.choice([" ", " ", ""]) for fragment in fragments)
    )


def _random_author(rng):
    active_authors = AUTHORS[:52] + AUTHORS[-3:]
    return _maybe_null(
        rng, SKEWED_AUTHOR if rng.random() < 0.4 else rng.choice(active_authors)
    )


def _posts(rng):
    """Generate posts whose refetches share only the id, and whose ids are uncorrelated with dates."""
    post_ids = range(SNAPSHOT_CUTOFF - 800, SNAPSHOT_CUTOFF + 60)
    fetches = [
        post(
            post_id,
            _random_author(rng),
            _random_text(rng),
            fetched=hour,
            repost=rng.random() < 0.2,
            created_at=timestamp_at(
                rng.choice([0, 743.9, 744, 3000, 9000]) + rng.randrange(2) * 24
            ),
            hashtags=_maybe_null(rng, [None] * rng.randrange(3)),
            urls=_maybe_null(rng, ["u"] * rng.randrange(2)),
            media=rng.choice([None, [], ["photo"]]),
            favorite_count=_maybe_null(rng, rng.choice([0, 1, 2, 7] * 200 + [2**33])),
            retweet_count=_maybe_null(rng, rng.randrange(4)),
            in_reply_to_status_id=rng.choice(
                [None, 0, 5, post_ids[3], post_id + rng.randint(-2, 1)]
            ),
        )
        | ({} if rng.random() < 0.95 else {"entities": None})
        for post_id in post_ids
        for hour in range(rng.choice([1, 1, 1, 3]))
    ]
    fetches += rng.choices(fetches, k=60)
    rng.shuffle(fetches)
    return fetches


def _random_profile(rng, user_id, fetched):
    return profile(
        user_id,
        fetched,
        description=_random_text(rng),
        followers_count=_maybe_null(rng, rng.choice([0, 3, 64, 320, 1600])),
        friends_count=_maybe_null(rng, rng.randrange(20)),
        verified=_maybe_null(rng, rng.random() < 0.3),
        url=rng.choice([None, "", " ", "https://home.example"]),
        protected=_maybe_null(rng, user_id != SKEWED_AUTHOR and rng.random() < 0.1),
    )


def _roster(rng):
    rows = [
        (_maybe_null(rng, user_id), _maybe_null(rng, rng.choice(LABELS)), name)
        for name, size in {
            "corpus": 48,
            "gold": 24,
            "inference": 24,
            "_other/list": 3,
        }.items()
        for user_id in rng.sample(AUTHORS, size) + rng.sample(AUTHORS, 3)
    ]
    return rows + rng.choices(rows, k=10)


def _build_roster_files(roster):
    files = []
    for name in sorted({name for _, _, name in roster}):
        entries = [
            (user, mbti)
            for user, mbti, roster_name in roster
            if roster_name == name and user is not None
        ]
        files.append((f"{name} 100% [a]+*.json", name, roster_json(*entries[::2])))
        files.append((f"../.{name}:ü.json", name, roster_json(*entries[1::2])))
    edge_cases = [
        None,
        "",
        "{}",
        "[]",
        '{"1": 5}',
        '{"1": {}}',
        '{"1": {"user_id": 1.0}}',
        "{} {}",
    ]
    edge_cases += [
        '{"k": 5, "k": {"user_id": "007", "mbti": "INTJ"}, "": {"user_id": 8}}'
    ]
    files += [
        (f"_odd{i}.json", "corpus", content) for i, content in enumerate(edge_cases)
    ]
    return [
        *files,
        ("loud.JSON", "gold", "{}"),
        ("", "gold", "{}"),
        (".json", "gold", edge_cases[-1]),
    ]


def _build_model_files(rng):
    def random_centroid(decimals):
        return {name: round(rng.random() * 12, decimals) for name in FEATURES}

    shared_centroid = random_centroid(5)
    centroids = [("ISTP", shared_centroid), ("ENFP", shared_centroid)]
    centroids += [(label, random_centroid(5)) for label in ("INTJ ", "Z", "A")]
    return [
        ("model.tsv", model_tsv(centroids)),
        (
            "_fine grained=1.tsv",
            model_tsv([("INTJ", random_centroid(7)), ("ENFP", random_centroid(6))]),
        ),
        (
            "reversed.tsv",
            "\r\n" + model_tsv([("A", {"favs": "1e-3"})], FEATURES[::-1], "\r\n\n"),
        ),
        ("twice.tsv", model_tsv([("A", {}), ("A", {})])),
        ("infinite.tsv", model_tsv([("A", {"favs": "1e999"})])),
        ("nothing.tsv", None),
        ("model.csv", model_tsv(centroids)),
    ]


def _random_post_line(rng, posts):
    return {
        "id": rng.choice(
            [rng.choice(posts)["id"], SNAPSHOT_CUTOFF - 900 - rng.randrange(9)]
        ),
        "user": rng.choice([{"id": rng.choice(AUTHORS)}] * 8 + [{"id": "4"}, 4, None]),
        "text": rng.choice([_random_text(rng)] * 8 + [5, {"a": 1}]),
        "entities": rng.choice(
            [{"hashtags": [1, {}], "user_mentions": [], "urls": [None]}, 1, 0]
        )
        or {"hashtags": "[1]", "media": []},
        "favorite_count": rng.choice([3, 3, "100+", "3", 1.5, True, 2**64]),
        "retweet_count": 1,
        "in_reply_to_status_id": rng.choice([None, 0, 9, "9"]),
        "retweeted_status": rng.choice([None] * 5 + [{}, {"id": 1}, "yes", []]),
    }


def _lines(rng, records):
    contents = [json.dumps(record, default=str) for record in records] + MALFORMED_LINES
    return [
        line(line_id, content, rng.randrange(4))
        for line_id, content in enumerate(contents)
    ]


def _random_tagged_post(rng, index):
    def random_token(form):
        return {
            "form": _maybe_null(rng, form),
            "lemma": _maybe_null(rng, form.lower()),
            "pos": _maybe_null(rng, rng.choice(["ADJ", "NOUN", "X"])),
            "ent": _maybe_null(rng, rng.choice("BIOO")),
            "sent_start": _maybe_null(rng, rng.random() < 0.2),
        }

    forms = rng.choices([*TEXT_FRAGMENTS, "", "-5", "Wort\n", "::"], k=rng.randrange(9))
    tokens = _maybe_null(rng, [_maybe_null(rng, random_token(form)) for form in forms])
    subset = "train" if index % 4 else "test"
    return (index, _maybe_null(rng, index % 9), subset, " ".join(forms), tokens)


def _random_embedding(rng, index):
    vector = [float(index % 3)] * 63 + [
        rng.choice([0.0] * 8 + [None, math.nan, math.inf])
    ]
    return (
        index,
        _maybe_null(rng, vector[: rng.choice([64] * 9 + [3])]),
        _maybe_null(rng, index % 6),
    )
