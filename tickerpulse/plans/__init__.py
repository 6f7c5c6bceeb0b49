"""Jobs and named queries that chain the operators over a folder of tables."""
