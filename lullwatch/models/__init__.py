"""Statistical and ML models, with features built by Spark aggregations and fitting by MLlib."""
