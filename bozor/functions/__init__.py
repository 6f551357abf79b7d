"""Rule data, declared schemas and shared column expressions."""
