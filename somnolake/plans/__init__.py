"""Domain jobs: quality gate, silver, gold, reports and their end-to-end run."""
