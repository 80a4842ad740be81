"""Column expressions shared by the operators: time bins, message decoding, encoding, detectors."""
