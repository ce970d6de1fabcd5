"""The obesity analysis: domain definitions, cleaning recipes, model suites and end-to-end jobs."""
