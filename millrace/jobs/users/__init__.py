"""Lookups on the large keyed users table, and a storage layout that makes them efficient."""
