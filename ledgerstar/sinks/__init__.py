"""Output sinks: atomically published, schema-enforced tables and the audit log."""
