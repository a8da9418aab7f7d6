"""Models trained on cleaned sale lines, using Spark aggregates for features and MLlib for fitting."""
