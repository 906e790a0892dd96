"""Inputs and outputs: named Parquet tables, CSV files held as lines,
admission limits, row caps, exact samples, previews and the shared folders
jobs write to."""
