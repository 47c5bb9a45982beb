"""Data quality, reconciliation and lineage checks for auditing reported figures."""
