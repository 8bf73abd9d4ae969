"""Reading the inputs: the landing area, delivered files, ledger and reference files."""
