"""Entry point for ``python -m lakelevel`` and for ``spark-submit``."""

from lakelevel.cli import main

if __name__ == "__main__":
    main()
