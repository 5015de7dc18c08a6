{{export_staged}},
{{products}},
{{report}}
