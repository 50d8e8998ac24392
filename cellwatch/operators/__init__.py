"""DataFrame operators: ``DataFrame -> DataFrame`` steps that compose into jobs."""
