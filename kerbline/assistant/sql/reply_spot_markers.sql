SELECT * EXCLUDE (replied_at) FROM markers
