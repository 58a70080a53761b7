"""Outbound logistics: manifests, load sheets, routes, returns and delivery service levels."""
