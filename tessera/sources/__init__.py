"""Readers and writers: files, partitioned lake tables, JDBC databases, Avro."""
