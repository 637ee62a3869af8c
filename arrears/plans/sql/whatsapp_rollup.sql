SELECT * FROM whatsapp_rollup
