"""DataFrame operators: reports, audits, analytics, bulk writes and sketches."""
