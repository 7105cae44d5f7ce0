"""Data quality: integrity profiles, input audits and station terminal health checks."""
