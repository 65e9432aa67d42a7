"""CLI entry point for ``python -m postfeed`` and ``spark-submit``."""

from postfeed.cli import main

if __name__ == "__main__":
    main()
