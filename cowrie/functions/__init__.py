"""Column builders shared by the staging models and the audits."""
