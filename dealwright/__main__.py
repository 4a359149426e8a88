"""CLI entry point: ``python -m dealwright --help``."""

import sys

from dealwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
