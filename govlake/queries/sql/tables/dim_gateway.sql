SELECT gateway_id, display_name, type, gateway_status FROM silver_gateways WHERE is_current
