"""Readers for landing files, workbooks, feed tables and relational databases."""
