"""Order pipelines: payment matching, totals, exports and delivery to external systems."""
