"""Logical plans of the warehouse: the star schema, its reports and the analytics built on it."""
