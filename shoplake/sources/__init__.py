"""Raw-file readers, declared schemas, writers and the layered warehouse."""
