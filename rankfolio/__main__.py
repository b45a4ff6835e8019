"""Entry point for ``python -m rankfolio`` and ``spark-submit``."""

from rankfolio.cli import main

if __name__ == "__main__":
    main()
