"""Logical plans of the models: staging, dimension, facts and reports."""
