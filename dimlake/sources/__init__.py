"""Reading and writing: declared schemas, Parquet, delimited text and the catalog."""
