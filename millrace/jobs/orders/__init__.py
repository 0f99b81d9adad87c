"""Jobs over the order status stream, and order lines from a topic and a catalog table."""
