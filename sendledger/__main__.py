"""CLI entry point for ``python -m sendledger`` and ``spark-submit``."""

from sendledger.cli import main

if __name__ == "__main__":
    main()
