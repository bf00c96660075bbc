"""Raw table schemas, reads, loads and the warehouse's stored tables."""
