"""DataFrame transformations for data quality, revenue, demand, route and fleet reports."""
