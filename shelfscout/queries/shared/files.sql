{{records}},
listings AS (SELECT env AS scope, * FROM records)
