"""CLI entry point for ``python -m stockflow`` and ``spark-submit``."""

from stockflow.cli import main

if __name__ == "__main__":
    main()
