"""CLI entry point for `python -m tracewright`."""

from tracewright.cli import main

main()
