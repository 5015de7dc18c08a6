WITH {{export_staged}}
SELECT {{staged_columns}} FROM staged
