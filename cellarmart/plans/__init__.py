"""The catalogue's transformations and reports, as functions that take and return DataFrames."""
