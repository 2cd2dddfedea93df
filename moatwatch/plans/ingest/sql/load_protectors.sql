SELECT seq, export_id, protector, enabled, protector_name FROM typed_protectors
