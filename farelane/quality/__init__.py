"""Data quality: declared checks, quarantine, reconciliation, audits and drift."""
