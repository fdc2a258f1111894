"""Entry point for ``python -m dueboard`` and for ``spark-submit``."""

from dueboard.cli import main

if __name__ == "__main__":
    main()
