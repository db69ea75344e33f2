"""Column roles and defaults of the customer-value workload.

Operators take column names as arguments; these constants are the recipe
the retail jobs use.
"""

from __future__ import annotations

import datetime as dt

ENTITY_KEY = "customer_id"
TARGET = "monthly_customer_value"

# The fourteen model features, in model order.
FEATURES = [
    "age",
    "gender",
    "loyalty_tier",
    "tenure_months",
    "avg_order_value",
    "purchase_frequency",
    "return_rate",
    "total_orders",
    "annual_income",
    "average_order_per_month",
    "days_since_last_purchase",
    "days_since_signup",
    "expected_days_between_purchases",
    "days_since_expected_last_purchase_date",
]

# The twelve numeric features, scaled by the training minimum and maximum.
NUMERIC_FEATURES = [
    "age",
    "tenure_months",
    "avg_order_value",
    "purchase_frequency",
    "return_rate",
    "total_orders",
    "annual_income",
    "average_order_per_month",
    "days_since_last_purchase",
    "days_since_signup",
    "expected_days_between_purchases",
    "days_since_expected_last_purchase_date",
]

CATEGORICAL_FEATURES = ["gender"]

# Ordinal feature and its fixed level order.
ORDINAL_FEATURES = {"loyalty_tier": ["low", "medium", "high"]}

# Columns of the customer-to-behaviour join, in output order.
JOINED_COLUMNS = [
    "customer_id",
    "age",
    "gender",
    "state",
    "annual_income",
    "loyalty_tier",
    "tenure_months",
    "signup_date",
    "customer_updated_at",
    "avg_order_value",
    "purchase_frequency",
    "return_rate",
    "monthly_customer_value",
    "last_purchase_date",
    "total_orders",
    "behavior_updated_at",
]

DERIVED_FEATURES = [
    "average_order_per_month",
    "days_since_last_purchase",
    "days_since_signup",
    "expected_days_between_purchases",
    "days_since_expected_last_purchase_date",
]

FEATURE_DESCRIPTIONS = {
    "average_order_per_month": "Orders per month of tenure; null at zero tenure.",
    "days_since_last_purchase": "Calendar days from the last purchase to the behaviour snapshot.",
    "days_since_signup": "Calendar days from signup to the behaviour snapshot.",
    "expected_days_between_purchases": "30 divided by the monthly purchase frequency; null at zero frequency.",
    "days_since_expected_last_purchase_date": "Days since the last purchase minus the expected gap, rounded; negative when early.",
}

MAIN_MODEL = "customer_value_regressor"
TRAINING_DATASET = "training_dataset"
OUTCOME_DATASET = "outcome_training_set"
FEATURE_VIEW = "customer_feature_view"
FEATURE_VIEW_VERSION = "V_1"

DEFAULT_ASOF = dt.datetime(2025, 7, 1)
SPLIT_SEED = 42
TEST_SIZE = 0.2

# Tuning grid of the boosted-tree search.
TUNING_GRID = {
    "max_depth": [1, 4, 6, 10],
    "eta": [0.01, 0.1, 0.8],
    "n_estimators": [10, 150, 500],
    "subsample": [0.5, 0.7, 1.0],
    "reg_lambda": [0.1, 1.0, 10.0],
}
NUM_TRIALS = 10
TUNING_METRIC = "mean_absolute_percentage_error"
TUNING_MODE = "min"

# Smallest divisor of the percentage error, the double machine epsilon.
MAPE_EPSILON = 2.220446049250313e-16
