"""Entry point for ``python -m lakelayers`` and for ``spark-submit``."""

from lakelayers.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
