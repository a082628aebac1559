"""Recompute spreadsheet formulas that depend on other cells, across many workbooks at once."""
