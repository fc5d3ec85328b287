"""Jobs over a lake snapshot folder: read raw tables, run operators, write tables."""
