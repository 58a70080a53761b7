"""Sales pipelines: order processing, order screening and product sales analysis."""
