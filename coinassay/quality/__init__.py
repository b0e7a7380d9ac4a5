"""Data quality reports for the feeds: failed responses, dropped rows and unsafe join keys."""
