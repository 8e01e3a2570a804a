"""Credit-risk datamart, default models and model monitoring as Spark jobs."""
