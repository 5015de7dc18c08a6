{{export_report}},
queue AS (SELECT {{queue_columns}} FROM report)
