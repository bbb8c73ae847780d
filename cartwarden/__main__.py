"""CLI entry point for ``python -m cartwarden`` and ``spark-submit cartwarden/__main__.py``."""

from cartwarden.cli import main

if __name__ == "__main__":
    main()
