"""Load, validate and analyse email campaign reports with Spark."""
