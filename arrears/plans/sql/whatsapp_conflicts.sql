SELECT * FROM whatsapp_conflicts
