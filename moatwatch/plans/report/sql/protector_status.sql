SELECT export_id, protector, enabled, protector_name FROM deciding_protectors
