"""Data quality: validation rules, reconciliation, audits and fault injection."""
