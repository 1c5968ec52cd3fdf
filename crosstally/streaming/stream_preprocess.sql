SELECT * EXCLUDE (origin) FROM encoded_forms WHERE origin = 'feed'
