"""Output formats for manual review and upload: CSV sheets, SQL scripts and graph commands."""
