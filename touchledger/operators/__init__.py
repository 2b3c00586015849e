"""DataFrame transformations for journeys, attribution credit, reports and merges."""
