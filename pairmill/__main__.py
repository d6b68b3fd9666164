"""CLI entry point for `python -m pairmill` and `spark-submit`."""

from pairmill.cli import main

if __name__ == "__main__":
    main()
