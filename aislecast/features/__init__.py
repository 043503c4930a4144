"""Point-in-time feature definitions, using only data available at the start of the forecast origin date."""
