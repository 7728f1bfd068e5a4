"""Table-in, table-out operators over listings, series and forecasts."""
