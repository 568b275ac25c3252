"""Single-file readers and writers, called from Spark tasks."""
