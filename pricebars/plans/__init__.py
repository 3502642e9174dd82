"""Composed jobs: model runs, checks, histories and the daily refresh."""
