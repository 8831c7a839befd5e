"""Entry point for ``python -m spanloom`` and ``spark-submit``."""

from spanloom.cli import main

if __name__ == "__main__":
    main()
