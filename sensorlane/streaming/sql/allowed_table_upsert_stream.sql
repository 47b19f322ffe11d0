SELECT msg_key, site, msg_offset
FROM {{allowed_table_latest}}
