"""End-to-end plans: describe, export and migrate tables named by the mapping table."""
