"""Entry point for `python -m lendgauge` and `spark-submit`."""

import sys

from lendgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
