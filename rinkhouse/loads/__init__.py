"""Jobs that write to the warehouse: staging, merges, backfill and shredding."""
