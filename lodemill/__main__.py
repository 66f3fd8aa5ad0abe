"""Entry point for ``python -m lodemill`` and ``spark-submit``."""

from lodemill.cli import main

if __name__ == "__main__":
    main()
