"""Command-line programs: ``python -m kith.jobs <program> <paths...>``."""
