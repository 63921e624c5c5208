"""Output sinks, all safe to replay after a failure."""
