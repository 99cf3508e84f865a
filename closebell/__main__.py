"""Entry point for ``python -m closebell`` and ``spark-submit closebell/__main__.py``."""

from closebell.cli import main

if __name__ == "__main__":
    main()
