"""CLI entry point for ``python -m refinery`` and ``spark-submit``."""

from refinery.cli import main

if __name__ == "__main__":
    main()
