"""Read-only audits of delivered files, stored files, runs and exports."""
