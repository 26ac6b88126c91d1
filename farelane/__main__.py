"""CLI entry point for ``python -m farelane`` and ``spark-submit farelane/__main__.py``."""

import sys

from farelane.cli import main

sys.exit(main())
