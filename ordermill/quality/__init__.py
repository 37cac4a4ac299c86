"""Data quality checks and cleaning for raw exports."""
