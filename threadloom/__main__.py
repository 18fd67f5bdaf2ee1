"""Entry point for ``python -m threadloom`` and ``spark-submit``."""

from threadloom.cli import main

if __name__ == "__main__":
    main()
