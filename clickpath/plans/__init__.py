"""Composed jobs: attribution reports, daily operation and the job catalog."""
