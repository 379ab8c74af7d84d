"""Column-expression helpers (all native Spark expressions, inside whole-stage codegen)."""
