"""Column expressions: decoding packed cells, encodings and metrics, all Spark built-ins."""
