"""Data quality checks, audits and monitoring. Checks report violations by key and never return personal data."""
