"""Input tables, their schemas, and readers for the raw CSV and JSON data."""
