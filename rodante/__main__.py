"""CLI entry point for `python -m rodante` and `spark-submit rodante/__main__.py`."""

from rodante.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
