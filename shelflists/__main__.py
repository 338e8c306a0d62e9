"""Entry point for ``python -m shelflists`` and ``spark-submit shelflists/__main__.py``."""

from shelflists.cli import main

if __name__ == "__main__":
    main()
