"""CLI entry point for ``python -m hemoline`` and ``spark-submit``."""

from hemoline.cli import main

if __name__ == "__main__":
    main()
