"""Batch jobs that read input paths and write tables. All are safe to rerun if interrupted."""
