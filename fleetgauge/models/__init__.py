"""Per-host and fleet-wide models that are fitted on Spark and saved for later scoring."""
