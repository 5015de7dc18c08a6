WITH {{feed}},
{{staged}}
SELECT {{staged_columns}} FROM staged
