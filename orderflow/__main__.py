"""Entry point for ``python -m orderflow`` and ``spark-submit``."""

from orderflow.cli import main

if __name__ == "__main__":
    main()
