"""Author profiling from short posts, on Spark."""

from quillprint.errors import InputError
from quillprint.operators.timelines import Timeline
from quillprint.plans.classifier import Classifier, split_roster
from quillprint.plans.corpus import Corpus
from quillprint.session import build_session
from quillprint.sources.archive import Archive

__all__ = [
    "Archive",
    "Classifier",
    "Corpus",
    "InputError",
    "Timeline",
    "build_session",
    "split_roster",
]
