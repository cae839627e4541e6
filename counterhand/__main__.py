"""CLI entry point for ``python -m counterhand`` and ``spark-submit``."""

from counterhand.cli import main

if __name__ == "__main__":
    main()
