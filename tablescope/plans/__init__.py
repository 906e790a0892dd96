"""Composed work: long-form reports, the whole training flow, upload
profiling, and the ready-made jobs that read a folder of tables."""
