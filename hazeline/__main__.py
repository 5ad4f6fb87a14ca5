"""CLI entry point. Run `python -m hazeline`, or pass this file to spark-submit."""

import sys

from hazeline.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
