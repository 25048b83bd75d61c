SELECT * EXCLUDE (boundary) FROM {{current_areas}}
