"""Data sources and sinks: input tables, the landing folder, workbooks and the warehouse."""
