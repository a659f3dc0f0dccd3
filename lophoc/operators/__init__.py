"""Read-only reports over the whole school: one row per key, never per request."""
