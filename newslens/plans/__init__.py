"""Whole jobs: each takes a session and a folder of Parquet tables and returns
the result DataFrame. Tables are read by name from that folder."""
