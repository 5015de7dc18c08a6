WITH {{export_staged}},
{{products}}
SELECT * EXCLUDE (scope, category) FROM products
