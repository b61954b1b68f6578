"""CLI entry point for ``python -m seriesmill`` and ``spark-submit``."""

from seriesmill.cli import main

if __name__ == "__main__":
    main()
