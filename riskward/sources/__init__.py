"""Reading tables, report files and lookup resources, and writing results to shared storage."""
