"""Storage readers and writers for landing folders, stored tables, CSV files and SQL databases."""
