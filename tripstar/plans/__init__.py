"""Composed jobs: silver builds, star loads, analyses and reports."""
