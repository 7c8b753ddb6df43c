"""Column-level functions: text cleaning, field splitting and value conversion.
All are built-in Spark expressions, so they stay inside whole-stage codegen."""
