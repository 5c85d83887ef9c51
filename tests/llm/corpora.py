"""Helpers for small test corpora. All texts, names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """
    document text_hash row words tokens lines spans size shard slot position score lang_pred
    fingerprint component count term n_words kept origin taken part title _salt a.b
""".split()


def documents(rows):
    """Build a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    return table(rows, DOCUMENTS_SCHEMA)


def make_numbered_documents(*texts):
    return documents(enumerate(texts))


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def prose(seed, length, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(length)
    )


@cache
def sample(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
