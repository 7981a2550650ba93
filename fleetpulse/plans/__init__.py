"""Fleet reports: each function maps fleet DataFrames to one result DataFrame."""
