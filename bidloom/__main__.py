"""Entry point for ``python -m bidloom`` and ``spark-submit``."""

from bidloom.cli import main

if __name__ == "__main__":
    main()
