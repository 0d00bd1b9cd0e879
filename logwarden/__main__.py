"""The entry point for ``python -m logwarden`` and for ``spark-submit``."""

import sys

from logwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
