"""Entry point for ``python -m feedstats`` and for ``spark-submit``."""

from feedstats.cli import main

if __name__ == "__main__":
    main()
