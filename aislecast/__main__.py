"""CLI entry point, also used as the application file for ``spark-submit``."""

from aislecast.cli import main

if __name__ == "__main__":
    main()
