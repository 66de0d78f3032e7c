"""shortlens: short-video engagement analytics on Spark.

Landed API pages become stored video and comment tables; comments are scored
with a lexicon-based sentiment model and rolled up per video; the rolled-up
videos are cleaned and turned into a wide feature table that explains view
counts with descriptive statistics, correlation, linear regression and random
forests.  Every step is a DataFrame transformation, so the work is planned by
Catalyst and spread over the cluster.
"""

__all__ = ["jobs"]
