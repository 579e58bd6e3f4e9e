"""Entry point for ``python -m tripstrata`` and ``spark-submit``."""

from tripstrata.cli import main

main()
