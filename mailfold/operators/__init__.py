"""DataFrame -> DataFrame operators over the project's tables."""
