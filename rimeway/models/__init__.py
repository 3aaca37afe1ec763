"""Machine learning models. Features use DataFrame windows and joins; training uses Spark MLlib."""
