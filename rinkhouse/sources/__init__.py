"""Input and output: Parquet tables, scratch directories, landing files and HTTP."""
