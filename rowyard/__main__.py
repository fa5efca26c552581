"""CLI entry point for ``python -m rowyard`` and ``spark-submit``."""

from rowyard.cli import main

if __name__ == "__main__":
    main()
