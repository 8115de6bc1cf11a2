"""Statistics and models fitted to the desk's historical data."""
