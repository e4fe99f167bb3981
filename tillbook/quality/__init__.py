"""Data quality checks on raw tables before a build and on models after it."""
