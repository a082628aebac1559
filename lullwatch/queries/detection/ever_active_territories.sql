SELECT DISTINCT territory_uid FROM {{filter_currently_stopped}} WHERE was_active
