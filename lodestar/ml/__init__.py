"""Models on Spark MLlib: least squares with summaries, forests, the flight-delay
pipeline, the review sentiment classifier and exact evaluation."""
