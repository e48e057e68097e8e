"""CLI entry point for `python -m climatally` and spark-submit."""

from climatally.cli import main

if __name__ == "__main__":
    main()
