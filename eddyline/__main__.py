"""CLI entry point for ``python -m eddyline`` and ``spark-submit``."""

from eddyline.cli import main

if __name__ == "__main__":
    main()
