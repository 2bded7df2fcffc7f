"""Entry point for ``python -m scorewright`` and for ``spark-submit``."""

from scorewright.cli import main

if __name__ == "__main__":
    main()
