SELECT * FROM clean_whatsapp_events
