"""Named jobs over a folder of tables, and the report suites that store results."""
