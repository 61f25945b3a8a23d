"""Entry point for ``python -m claimgraph`` and ``spark-submit``."""

from claimgraph.cli import main

if __name__ == "__main__":
    main()
