"""Frame operators: fields, choices, schema discovery, nesting, joins, callbacks, objects."""
