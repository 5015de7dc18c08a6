WITH {{export}},
{{parsed}}
SELECT {{staged_columns}} FROM parsed
