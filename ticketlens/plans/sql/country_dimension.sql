SELECT code, country, region, sub_region FROM countries
