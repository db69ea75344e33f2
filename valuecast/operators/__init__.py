"""Building blocks of the jobs: joins, splits, encoders, trees, boosting, registry and monitors."""
