"""Silver and gold layers, reports, catalog and data-quality views, approximate aggregates."""
