"""Weather forecast coverage and weather-based production forecasts."""
