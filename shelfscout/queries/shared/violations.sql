violations AS (SELECT * FROM (SELECT *, unnest({{row_checks}}, recursive := true) FROM staged) WHERE broken)
