"""Job entry points: one function of (spark, source folder) per job."""
