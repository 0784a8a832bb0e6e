"""Extract, clean, load, validate and analyse prescribing records on Apache Spark."""
