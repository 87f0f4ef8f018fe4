"""DataFrame operators: functions from DataFrames and parameters to a DataFrame, one module per
subject (prices, rentals, sales, catalog, feeds, quality, tables)."""
