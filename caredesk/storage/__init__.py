"""Storage for results: Parquet tables, the warehouse that catalogs them, and scratch space."""
