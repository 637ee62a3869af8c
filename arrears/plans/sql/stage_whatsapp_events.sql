SELECT * FROM stg_whatsapp_events
