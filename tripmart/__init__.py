"""tripmart: trip-feed cleaning, marts and analytics as Spark DataFrame jobs."""
