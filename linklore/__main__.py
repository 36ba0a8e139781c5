"""Entry point for ``python -m linklore`` and for ``spark-submit``."""

import sys

from linklore.cli import main

if __name__ == "__main__":
    sys.exit(main())
