"""Table-level operators: validation, features, centroids, neighbours, scoring."""
