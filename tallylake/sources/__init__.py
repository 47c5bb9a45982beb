"""Data sources and storage: broker exports, input tables and the lakehouse."""
