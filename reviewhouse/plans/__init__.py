"""The jobs: analyses, chart data, loads, upserts, the file ledger, estimates and the report."""
