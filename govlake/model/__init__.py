"""The data model: stored tables, input feeds and the agent card schema."""
