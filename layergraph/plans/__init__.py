"""Ready-made jobs: each function takes (spark, root folder of the store tables)."""
