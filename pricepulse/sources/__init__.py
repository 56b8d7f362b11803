"""Readers for the job's input tables, landed JSON bodies and HTTP catalogs."""
