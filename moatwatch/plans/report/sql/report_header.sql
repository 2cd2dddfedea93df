SELECT export_id, webapp, start_date, end_date FROM usable_meta
