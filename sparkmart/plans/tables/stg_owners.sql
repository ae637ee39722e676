SELECT owner_id, first_name, last_name, email, specialty, _loaded_at AS loaded_at FROM raw_owners
