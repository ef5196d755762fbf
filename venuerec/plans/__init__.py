"""File-to-file jobs, the named queries over a data folder, and DuckDB statements of them."""
