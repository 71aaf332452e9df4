"""Batch jobs: read the tables, run the operators, write stored outputs."""
