"""DataFrame-to-DataFrame transformations. None reads or writes a caller-supplied path."""
