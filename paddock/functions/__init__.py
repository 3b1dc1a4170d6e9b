"""Column expressions shared by the jobs: key normalisation, codes, messages."""
