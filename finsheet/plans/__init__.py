"""Plans for loading feeds into tables: table definitions, lazy archive views, loading, ingestion and rollback."""
