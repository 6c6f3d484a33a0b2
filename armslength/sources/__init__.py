"""Data sources and storage: table schemas, loan files, the layered warehouse and keyed tables."""
