SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM ${clean_deliveries}
