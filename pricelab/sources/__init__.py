"""Reading and writing the price table, and turning landed payloads into bars."""
