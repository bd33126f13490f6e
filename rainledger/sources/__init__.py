"""External I/O: input tables, the weather service, files, the catalog and the database."""
