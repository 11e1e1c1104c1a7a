"""Reading raw tables, landing delivered files and committed table storage."""
