"""formline: Spark jobs for head-to-head league match analytics.

Stored web pages become a match log, the match log becomes point-in-time
features for both sides of every match, and the features feed repeatable
splits, resampling, tree-model search, evaluation and batch scoring.
Every step is a DataFrame transformation, so Spark plans, partitions and
shuffles the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
