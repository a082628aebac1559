"""Readers and writers: exports, territory lists, workbooks and stored tables."""
