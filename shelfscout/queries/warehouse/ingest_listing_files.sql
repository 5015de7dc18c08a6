WITH {{records}}
SELECT * EXCLUDE (record_number) FROM records
