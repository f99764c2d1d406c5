"""CLI entry point for ``python -m ticktrail`` and ``spark-submit``."""

from ticktrail.cli import main

if __name__ == "__main__":
    main()
