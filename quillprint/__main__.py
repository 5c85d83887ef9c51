"""CLI entry point: ``python -m quillprint`` or ``spark-submit quillprint/__main__.py``."""

import sys

from quillprint.cli import main

sys.exit(main())
