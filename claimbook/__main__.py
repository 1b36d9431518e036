"""CLI entry point for ``python -m claimbook`` and ``spark-submit``."""

from claimbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
