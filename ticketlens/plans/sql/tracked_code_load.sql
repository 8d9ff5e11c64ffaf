SELECT region_schema, code, category FROM tracked
