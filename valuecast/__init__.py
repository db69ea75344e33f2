"""valuecast: customer-value modelling on Spark.

Feature derivation, point-in-time training sets, encoders, boosted-tree
training and tuning, model selection, SHAP explanations, scoring and drift
monitoring, all expressed as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
