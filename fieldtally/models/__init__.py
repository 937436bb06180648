"""Statistical models, fitted on weighted counts that Spark pre-aggregates from the logs."""
