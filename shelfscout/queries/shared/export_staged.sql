{{export}},
{{staged}}
