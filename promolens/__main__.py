"""Entry point for ``python -m promolens`` and for ``spark-submit``."""

import sys

from promolens.cli import main

if __name__ == "__main__":
    sys.exit(main())
