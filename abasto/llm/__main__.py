"""CLI entry point for the corpus operators."""

import sys

from abasto.llm.cli import main

sys.exit(main())
