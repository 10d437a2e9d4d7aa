"""Workflow logic: each function takes a RetailTables catalog and returns a DataFrame."""
