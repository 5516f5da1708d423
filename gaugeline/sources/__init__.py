"""I/O for the landing folder, Parquet tables, dataset folders and scratch space."""
