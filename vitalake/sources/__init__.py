"""Sources and sinks: landed tables, bronze files and the lake's own tables."""
