"""The refresh and its reports, each a function from DataFrames to a DataFrame."""
