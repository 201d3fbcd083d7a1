"""Entry point for ``python -m rankloom`` and ``spark-submit``."""

from rankloom.cli import main

if __name__ == "__main__":
    main()
