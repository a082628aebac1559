"""Utilities for handling data skew, where one hot key accounts for a large share of rows."""
