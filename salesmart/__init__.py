"""Sales analytics on Spark: landing feeds to cleaned, cumulative tables and monthly marts."""
