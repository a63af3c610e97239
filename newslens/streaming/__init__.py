"""Incremental jobs: streaming daily totals, a streaming hot-news report, and
per-arrival-day merges into a persistent table."""
