"""Animal jobs: a keyed table, its changelog of client writes, and its wide-column equivalent."""
