"""Read-only reports on the warehouse and its runs. Each takes DataFrames and returns one."""
