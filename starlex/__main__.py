"""CLI entry point. This is also the file to pass to ``spark-submit``."""

from starlex.cli import main

if __name__ == "__main__":
    main()
