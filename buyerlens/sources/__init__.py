"""Source tables: reading, validation and order cleaning."""
