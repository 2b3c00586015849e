"""Statistical models of channels, journeys and users, fitted on Spark aggregates."""
