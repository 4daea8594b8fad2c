"""Entry point for ``python -m pedalhouse`` and for ``spark-submit``."""

import sys

from pedalhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
