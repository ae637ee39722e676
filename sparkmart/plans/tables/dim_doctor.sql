SELECT md5(owner_id::VARCHAR) AS doctor_key, owner_id AS doctor_id, first_name, last_name, email,
    _loaded_at AS loaded_at
FROM owners
