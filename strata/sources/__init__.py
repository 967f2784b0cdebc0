"""Readers and writers: CSV deliveries in, Parquet layers out."""
