"""User-facing jobs: reports, audits, CSV imports, batch ingest, backups and restores."""
