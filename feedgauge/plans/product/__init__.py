"""Reports, dashboards, and audience and retention analyses."""
