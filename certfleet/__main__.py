"""Entry point for ``python -m certfleet`` and ``spark-submit``."""

from certfleet.cli import main

if __name__ == "__main__":
    main()
