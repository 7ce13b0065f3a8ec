"""Jobs and published reports for metered production and grid losses."""
