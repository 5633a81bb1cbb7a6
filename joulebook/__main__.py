"""Entry point for `python -m joulebook` and for spark-submit."""

import sys

from joulebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
