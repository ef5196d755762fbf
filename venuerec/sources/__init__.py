"""Input tables, their schemas, and the JSON-lines and CSV formats used between jobs."""
