SELECT * FROM {{processed_pairs}} WHERE is_stopped
