"""``DataFrame -> DataFrame`` operators, composable with ``DataFrame.transform``."""

from tablewright.operators import aggregates, clean, joins, profile, select, windows

__all__ = ["aggregates", "clean", "joins", "profile", "select", "windows"]
