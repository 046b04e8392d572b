"""CLI entry point for ``python -m abasto`` and ``spark-submit``."""

import sys

from abasto.cli import main

sys.exit(main())
