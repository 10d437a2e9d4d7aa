"""Reusable table operators: sales scope, stock at a date, table changes, ranking."""
