"""Entry point for ``python -m filingworks`` and ``spark-submit``."""

from filingworks.cli import main

if __name__ == "__main__":
    main()
