"""Entry point for ``python -m saldora`` and ``spark-submit``."""

import sys

from saldora.cli import main

if __name__ == "__main__":
    sys.exit(main())
