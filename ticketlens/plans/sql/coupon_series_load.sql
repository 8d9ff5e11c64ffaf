SELECT region_schema, id, name, active FROM series
