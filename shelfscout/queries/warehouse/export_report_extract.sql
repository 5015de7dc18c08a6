WITH {{export_report}}
SELECT {{report_columns}} FROM report
