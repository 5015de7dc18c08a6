WITH {{records}}
SELECT env, env || '_raw.raw_listings' AS table_name,
    (SELECT count(*) FROM listing_files WHERE listing_files.env = environments.env) AS file_count,
    (SELECT count(*) FROM records WHERE records.env = environments.env) AS row_count,
    (SELECT count(*) FROM bodies WHERE bodies.env = environments.env AND len(fields) <> len(header)) AS rejected_count
FROM (VALUES ('dev'), ('prod')) AS environments(env)
