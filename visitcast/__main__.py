"""Entry point for ``python -m visitcast`` and for spark-submit."""

from visitcast.cli import main

main()
