"""Raw feed tables, landing CSV files, bronze load logs and table sinks."""
