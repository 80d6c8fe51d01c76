"""Models that score sends, recipients and deliveries."""
