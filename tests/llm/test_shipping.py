"""Test that task code can be unpickled on executors where the library is not installed."""

import subprocess
import sys

from pyspark import cloudpickle

from quillprint.llm import (
    dictionaries,
    html_layout,
    html_tree,
    language,
    periodicity,
    postings,
)

EXECUTOR_CALLABLES = [
    dictionaries.DictionaryPair,
    html_layout.render,
    html_tree.parse,
    language.LanguageModel,
    periodicity.find_runs,
    postings._search_segment,
]


def test_executor_callables_unpickle_without_library_installed():
    script = "import pickle, sys; sys.modules['quillprint'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
