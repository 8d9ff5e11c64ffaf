SELECT * FROM series_summary
