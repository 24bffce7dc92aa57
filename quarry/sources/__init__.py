"""Readers and writers: delimited text, key-value lines, sequence files,
JSON folders as partitioned tables, Avro, LIBSVM, JDBC, bulk loads and
tuned table layouts."""
