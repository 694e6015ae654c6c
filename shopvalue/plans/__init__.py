"""Batch plans: writing the nine output tables in dependency order, resuming
a stopped run, and refreshing only what newly arrived shards touch."""
