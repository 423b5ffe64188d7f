SELECT item_id, principal_identifier, principal_display_name, principal_type, email_address,
       access_right
FROM bronze_item_users WHERE is_current
