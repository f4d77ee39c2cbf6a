"""Price analytics for daily snapshots of marketplace listings, on Apache Spark."""
