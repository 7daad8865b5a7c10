"""Entry point for ``python -m citytrips`` and ``spark-submit``."""

from citytrips.cli import main

if __name__ == "__main__":
    main()
